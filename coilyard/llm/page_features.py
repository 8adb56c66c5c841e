"""Per-element features for main-text extraction, based on markup, DOM position and text structure."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Collection
from functools import cached_property
from itertools import takewhile

from coilyard.llm.dom import HEADING_TAGS, Element, Page

# Tags, ARIA roles, and class and id tokens that indicate boilerplate ("furniture" in feature names) or article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Matches boilerplate words inside compound names such as "usercomments" or "adbox".
BOILERPLATE_COMPOUND_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!ar[yi]|able)|cookie|footer|menu|navigation|newsletter|sidebar"
    r"|\bads?(banner|block|box|bygoogle|container|slot|unit|wrap)"
)
# Boilerplate words that also name ordinary article sections, as in "related-work" or "side-effects".
AMBIGUOUS_WORDS = frozenset(
    "discussion foot recommended related search share sharing side social".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Headings that identify their container as boilerplate.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? )?(comments?|responses|replies)|leave a (comment|reply)|advertisement|sponsored"
    r"|(related|popular|recommended)( (articles|links|posts|stories))?|most read|newsletter)[\W\d]*",
    re.IGNORECASE,
)

# Tokens after one of these describe an element's contents or topic, not its role, as in "has-comments" or "tag-social".
QUALIFIERS = frozenset("and category has no tag topic with without".split())

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

LENGTH_STEPS = (25, 100, 300)
LENGTH_NAMES = ("few words", "a line", "a paragraph", "a long paragraph")
LINK_DENSITY_THRESHOLD = 0.7

# A container inside an article with this much prose of its own is not classified as boilerplate by name alone.
MIN_PROSE_CHARS = 80

# When selecting the core, a text-only container may be a paragraph of its parent, so the parent is credited with a
# fraction of its text. Containers marked as articles get a score multiplier and a fixed bonus.
PARAGRAPH_SHARE = 0.8
MARKED_FACTOR, MARKED_CHARS = 5, 400

# Prior main-text log-odds per feature, used as both the initial weights and the regularization target.
NODE_PRIORS = {
    "marked as furniture": -12.0,
    "inside furniture": -8.0,
    "running text under a name": 5.0,
    "named as furniture": -12.0,
    "named by an everyday word": -4.0,
    "named by a class": -7.0,
    "heading repeats the name": 5.0,
    "marked as article": 1.0,
    "is the core": 5.0,
    "inside the core": 2.5,
    "around the core": -1.0,
    "beside the core": -3.0,
    "far from the core": -4.0,
    "outside a marked core": -3.0,
    "inside a marked article": 0.5,
    "title beside the core": 8.0,
    "bare box among paragraphs": -5.0,
    "list of links": -8.0,
    "mostly a link": -2.5,
    "is a paragraph": 0.5,
    "is a heading": 0.0,
    "few words": -0.5,
    "a line": 0.0,
    "a paragraph": 0.5,
    "a long paragraph": 1.5,
}

# Prior log-potential, per element kind, for sharing the parent's label.
INLINE, LEAF, CONTAINER = range(3)
EDGE_PRIORS = {INLINE: 4.0, LEAF: 1.5, CONTAINER: 1.5}


def _attribute_words(element: Element) -> set[str]:
    """Tokenize the attributes that describe an element's role, skipping heading ids that likely repeat the text."""
    attrs = {
        name: element.attributes.get(name) or ""
        for name in ("class", "id", "role", "itemprop")
    }
    if element.tag in HEADING_TAGS and (
        re.search("[-_]", attrs["id"]) or attrs["id"].lower() in AMBIGUOUS_WORDS
    ):
        del attrs["id"]
    tokenized = (
        map(str.lower, NAME_WORD_PATTERN.findall(name))
        for name in " ".join(attrs.values()).split()
    )
    return {
        token
        for tokens in tokenized
        for token in takewhile(lambda token: token not in QUALIFIERS, tokens)
    }


def _markup_hints(element: Element) -> tuple[frozenset[str], bool]:
    """Return the boilerplate hints in an element's tag and attributes, and whether they mark it as an article."""
    boilerplate = BOILERPLATE_TAGS & {element.tag}
    is_article = element.tag in ARTICLE_TAGS
    if (attributes := element.attributes) and element.tag not in ("html", "body"):
        tokens = _attribute_words(element)
        boilerplate |= {
            token
            for token in tokens
            if token in BOILERPLATE_WORDS or BOILERPLATE_COMPOUND_PATTERN.search(token)
        }
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""):
            boilerplate |= {"hidden"}
        is_article |= not tokens.isdisjoint(ARTICLE_WORDS)
    return boilerplate, is_article


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes.get("class")


class PageLayout:
    """Model features for a page's elements. If ``use_marks`` is false, tag and attribute hints are ignored.

    The core is the container whose own paragraphs hold the most prose, plus its siblings with the same tag and class.
    """

    def __init__(self, page: Page, use_marks: bool = True):
        self.page, elements = page, page.elements
        self.n_chars = page.subtree_sums([element.n_chars for element in elements])
        self.link_chars = page.subtree_sums(
            [element.n_chars * element.in_link for element in elements]
        )
        self.n_links = page.subtree_sums([element.tag == "a" for element in elements])
        self.kind = [
            LEAF if element.block == index else INLINE
            for index, element in enumerate(elements)
        ]
        for index, element in enumerate(elements[1:], 1):
            if element.block == index and self.n_chars[index]:
                self.kind[elements[element.parent].block] = CONTAINER

        # Ignore hints inside code elements, where class names come from a syntax highlighter.
        skip_hints = page.inherited(
            [element.tag == "code" or not use_marks for element in elements]
        )
        hints = [
            (frozenset(), False) if skip else _markup_hints(element)
            for element, skip in zip(elements, skip_hints)
        ]
        self.is_tagged = [
            use_marks and element.tag in ARTICLE_TAGS for element in elements
        ]
        headers = {
            index for index, (tokens, _) in enumerate(hints) if tokens == {"header"}
        }
        boilerplate = {
            index for index, (tokens, _) in enumerate(hints) if tokens
        } - headers
        self.doubted = self._with_running_text(
            {index: hints[index][0] for index in boilerplate}, hints
        )
        boilerplate -= self.doubted.keys()
        boilerplate |= (
            self._without_article_headings(headers) | self._headed_as_furniture()
        )
        self.in_doubted = page.inherited(
            [index in self.doubted for index in range(len(elements))]
        )
        self.names = [frozenset()]
        for element, skip in zip(elements[1:], skip_hints[1:]):
            self.names.append(
                not skip
                and element.attributes
                and _attribute_words(element)
                or self.names[element.parent]
            )
        self.is_furniture = [
            index in boilerplate and not self._wraps_page(index)
            for index in range(len(elements))
        ]
        self.in_furniture = page.inherited(self.is_furniture)
        self.is_article = [
            is_marked and not excluded
            for (_, is_marked), excluded in zip(hints, self.in_furniture)
        ]
        self.in_article = page.inherited(self.is_article)

    def _with_running_text(
        self, candidates: dict[int, frozenset[str]], hints: list[tuple]
    ) -> dict[int, frozenset[str]]:
        """Return the ambiguous boilerplate candidates: prose containers in an article that are flagged only by name."""
        elements = self.page.elements
        prose_chars = Counter()
        for index in range(len(elements) - 1, 0, -1):
            if elements[index].tag == "p":
                prose_chars[index] = self.n_chars[index] - self.link_chars[index]
            if elements[index].tag in ("p", "section") and index not in candidates:
                prose_chars[elements[index].parent] += prose_chars[index]
        in_article = self.page.inherited([is_article for _, is_article in hints])
        return {
            index: tokens
            for index, tokens in candidates.items()
            if (element := elements[index]).tag in ("div", "section")
            and in_article[element.parent]
            and prose_chars[index] + element.n_chars >= MIN_PROSE_CHARS
            and not (
                "hidden" in tokens
                or "role" in element.attributes
                or self._wraps_page(index)
            )
        }

    def _without_article_headings(self, headers: set[int]) -> set[int]:
        """Return header boilerplate. For an ``article`` header with headings, only children without headings count."""
        elements = self.page.elements
        if not headers:
            return headers
        in_article = self.page.inherited(
            [element.tag == "article" for element in elements]
        )
        n_headings = self.page.subtree_sums(
            [element.tag in HEADING_TAGS or element.tag == "th" for element in elements]
        )
        article_headers = {
            index for index in headers if in_article[index] and n_headings[index]
        }
        bylines = {
            i
            for i, element in enumerate(elements)
            if element.parent in article_headers and not n_headings[i]
        }
        return (headers - article_headers) | bylines

    def _headed_as_furniture(self) -> set[int]:
        """Return the containers that start with a boilerplate heading such as "3 comments"."""
        return {
            index
            for index, text in self._headings.items()
            if BOILERPLATE_HEADING_PATTERN.fullmatch(text)
        }

    @cached_property
    def _headings(self) -> dict[int, str]:
        """Heading text by element index, for containers that start with a heading."""
        elements = self.page.elements
        single_fragments = (block[0] for block in self.page.blocks if len(block) == 1)
        return {
            index - 1: text
            for index, text in single_fragments
            if elements[index].tag in HEADING_TAGS - {"h1"}
            and elements[index].parent == index - 1
            and elements[index - 1].tag in ("div", "section", "td")
        }

    @cached_property
    def _has_paragraphs(self) -> set[int]:
        return {element.parent for element in self.page.elements if element.tag == "p"}

    @cached_property
    def _holds_article(self) -> list[bool]:
        """Whether each element contains paragraphs and most of the page's landmarks (``h1`` tags and first article)."""
        first_article = self.is_tagged.index(True) if any(self.is_tagged) else -1
        tags = [element.tag for element in self.page.elements]
        landmarks = self.page.subtree_sums(
            [tag == "h1" or index == first_article for index, tag in enumerate(tags)]
        )
        paragraphs = self.page.subtree_sums([tag == "p" for tag in tags])
        return [
            2 * count > landmarks[0] and n_paragraphs > 0
            for count, n_paragraphs in zip(landmarks, paragraphs)
        ]

    def _wraps_page(self, index: int) -> bool:
        """A page-wide form, a wrapper named "has-sidebar" or an unclosed menu holds the article and most text."""
        prose_chars, total_prose_chars = (
            self.n_chars[i] - self.link_chars[i] for i in (index, 0)
        )
        return 2 * prose_chars > total_prose_chars and self._holds_article[index]

    def _core(self) -> int:
        elements = self.page.elements
        prose_chars = [0.0] * len(self.kind)
        for index, element in enumerate(elements):
            if element.n_chars and not (
                element.in_link or self.in_furniture[index] or self.in_doubted[index]
            ):
                container = block = element.block
                while container and not self._can_hold_article(container):
                    container = elements[elements[container].parent].block
                prose_chars[container] += element.n_chars
                ancestor = elements[elements[block].parent].block
                is_nested = elements[ancestor].tag not in ("html", "body", "tr")
                if container == block > 0 and self.kind[block] == LEAF and is_nested:
                    prose_chars[ancestor] += PARAGRAPH_SHARE * element.n_chars
        title_parents = {element.parent for element in elements if element.tag == "h1"}
        signature_counts = Counter(
            _sibling_signature(element)
            for element, is_marked in zip(elements, self.is_article)
            if is_marked
        )

        def score_candidate(index: int) -> float:
            """Score a core candidate. Marked siblings sharing a signature are likely teasers and get no markup bonus."""
            is_marked = (
                self.is_article[index]
                and prose_chars[index] > 0
                and signature_counts[_sibling_signature(elements[index])] == 1
            )
            score = (
                MARKED_FACTOR * prose_chars[index] + MARKED_CHARS
                if is_marked
                else prose_chars[index]
            )
            return 2 * score if index in title_parents else score

        core = ancestor = max(range(len(prose_chars)), key=score_candidate)
        while ancestor >= 0 and not (
            self.is_tagged[ancestor] and elements[ancestor].tag == "article"
        ):
            ancestor = elements[ancestor].parent
        return core if ancestor < 0 else ancestor

    def _can_hold_article(self, index: int) -> bool:
        tag = self.page.elements[index].tag
        return (
            tag in ("body", "center", "div", "section", "td")
            or tag in ARTICLE_TAGS
            or tag in BOILERPLATE_TAGS
        )

    def _zones(self, core: int) -> list[str]:
        elements = self.page.elements
        core_element = self.page.elements[core]
        match_siblings = core_element.tag in ("article", "section") or bool(
            core_element.attributes.get("class")
        )
        is_flat = core_element.tag in ("html", "body") and core in self._has_paragraphs
        ancestors, ancestor = set(), core_element.parent
        while ancestor >= 0:
            ancestors.add(ancestor)
            ancestor = elements[ancestor].parent
        zones = []
        for index, element in enumerate(elements):
            if (
                index == core
                or match_siblings
                and _sibling_signature(element) == _sibling_signature(core_element)
            ):
                zones.append("is the core")
            elif index in ancestors:
                zones.append("around the core")
            elif is_flat and element.parent == core and element.tag == "div":
                zones.append("beside the core")
            elif element.parent in ancestors:
                zones.append(
                    "beside the core"
                    if element.parent == core_element.parent
                    else "far from the core"
                )
            else:
                zones.append(
                    "inside the core"
                    if zones[element.parent] == "is the core"
                    else zones[element.parent]
                )
        return zones

    def features(self) -> list[list[str]]:
        """Return each element's active feature names, as keys of ``NODE_PRIORS``."""
        core = self._core()
        return [
            self._features(index, zone, self.is_article[core])
            for index, zone in enumerate(self._zones(core))
        ]

    def _features(self, index: int, zone: str, core_is_marked: bool) -> list[str]:
        if self.in_furniture[index]:
            return [
                (
                    "marked as furniture"
                    if self.is_furniture[index]
                    else "inside furniture"
                )
            ]
        if self.kind[index] == INLINE or not self.n_chars[index]:
            return []
        tag = self.page.elements[index].tag
        is_leaf = self.kind[index] == LEAF
        is_link_dense = (
            self.link_chars[index] > LINK_DENSITY_THRESHOLD * self.n_chars[index]
        )
        is_among_paragraphs = self.page.elements[index].parent in self._has_paragraphs
        flags = {
            zone: True,
            "marked as article": self.is_article[index],
            "outside a marked core": core_is_marked
            and zone in ("beside the core", "far from the core"),
            "inside a marked article": self.in_article[index],
            "bare box among paragraphs": tag == "div"
            and is_leaf
            and zone == "inside the core"
            and is_among_paragraphs,
            "title beside the core": tag == "h1"
            and zone == "beside the core"
            and not is_link_dense,
            "list of links": is_link_dense and self.n_links[index] > 2,
            "mostly a link": is_link_dense,
            "is a paragraph": tag == "p",
            "is a heading": tag in HEADING_TAGS,
            LENGTH_NAMES[bisect(LENGTH_STEPS, self.n_chars[index])]: is_leaf,
        }
        if index in self.doubted:
            flags |= self._doubts(index)
        elif self.in_doubted[index]:
            # Keep only link features, so prose follows the label of its ambiguous container.
            flags = {name: flags[name] for name in ("list of links", "mostly a link")}
        return [name for name, is_active in flags.items() if is_active]

    def _doubts(self, index: int) -> dict[str, bool]:
        """Return features for an ambiguous prose container. An id suggests a section anchor, and a class a widget."""
        tokens = self.doubted[index]
        classes = (self.page.elements[index].attributes.get("class") or "").lower()
        heading = NAME_WORD_PATTERN.findall(self._headings.get(index, "").lower())
        return {
            "running text under a name": True,
            "named as furniture": not tokens <= AMBIGUOUS_WORDS,
            "named by an everyday word": tokens <= AMBIGUOUS_WORDS,
            "named by a class": any(token in classes for token in tokens),
            "heading repeats the name": tokens
            <= {
                word
                for word in heading
                if not BOILERPLATE_HEADING_PATTERN.fullmatch(word)
            },
        }

    def name_features(self) -> list[Collection[str]]:
        """Return each non-empty block's attribute tokens, or else its nearest ancestor's, as learnable features."""
        return [
            tokens if self.kind[i] != INLINE and self.n_chars[i] else ()
            for i, tokens in enumerate(self.names)
        ]

    def marked_text(self) -> str | None:
        """Return the non-boilerplate text of the page's only ``article``, or else its only ``main``, or else None."""
        for tag in ("article", "main"):
            matches = [
                element.tag == tag and marked
                for element, marked in zip(self.page.elements, self.is_article)
            ]
            if sum(matches) == 1:
                return self.page.text(
                    [
                        a and not b
                        for a, b in zip(self.page.inherited(matches), self.in_furniture)
                    ]
                )
        return None
