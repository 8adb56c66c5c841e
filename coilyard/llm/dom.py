"""Parse HTML, including malformed markup, into an element tree and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: block-level elements, void elements, and elements whose content is never rendered as text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, for elements whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Character references with thousands of digits exceed Python's integer string conversion limit.
OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """A DOM element. ``block`` indexes the nearest block element (possibly itself); ``n_chars`` counts direct text."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    in_link: bool = False
    is_shown: bool = True
    n_chars: int = 0


class Page(HTMLParser):
    """A parsed page. ``elements`` are in document order after a root; ``blocks`` hold (element index, text) pairs."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("html", {}, parent=-1, block=0)]
        self.blocks: list[list[tuple[int, str]]] = [[]]
        self._open, self._open_tags = [0], Counter()
        self.feed(OVERLONG_CHAR_REF.sub("", html))
        # Unparsed input is either trailing text, which is flushed, or a truncated tag or comment, which is dropped.
        if not self.rawdata.startswith("<"):
            self.close()

    def parse_html_declaration(self, start: int) -> int:
        """Treat marked sections such as ``<![endif]>`` as comments, as browsers do. Older parsers fail on some."""
        if self.rawdata.startswith("<![", start) and not self.rawdata.startswith(
            "<![CDATA[", start
        ):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_tag := self.elements[self._current.block].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                if not self._current.is_shown:
                    break
                self.handle_endtag(open_tag)
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            parent, idx = self._current, len(self.elements)
            block = idx if tag in BLOCK_TAGS else parent.block
            in_link = parent.in_link or tag == "a"
            is_shown = parent.is_shown and tag not in NON_TEXT_TAGS
            self.elements.append(
                Element(tag, dict(attrs), self._open[-1], block, in_link, is_shown)
            )
            self._open.append(idx)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._end_block()

    def handle_data(self, data: str) -> None:
        if self._current.is_shown:
            self._current.n_chars += len(data.strip())
            self.blocks[-1].append((self._open[-1], data))

    @property
    def _current(self) -> Element:
        return self.elements[self._open[-1]]

    def _end_block(self) -> None:
        if self.blocks[-1] and self._current.is_shown:
            self.blocks.append([])

    def block_texts(self, keep_mask: Sequence[bool]) -> Iterator[str]:
        """Yield each block's text from the elements selected by ``keep_mask``, with whitespace collapsed."""
        for block in self.blocks:
            yield " ".join(
                "".join(text if keep_mask[idx] else " " for idx, text in block).split()
            )

    def text(self, keep_mask: Sequence[bool]) -> str:
        return " ".join(filter(None, self.block_texts(keep_mask)))

    def subtree_sums(self, values: Sequence[float]) -> list[float]:
        """For each element, return the sum of ``values`` over the element and its descendants."""
        sums = list(values)
        for idx in range(len(sums) - 1, 0, -1):
            sums[self.elements[idx].parent] += sums[idx]
        return sums

    def inherited(self, flags: Sequence[bool]) -> list[bool]:
        """For each element, return whether the element or any of its ancestors is flagged."""
        flags = list(flags)
        for idx in range(1, len(flags)):
            flags[idx] = flags[idx] or flags[self.elements[idx].parent]
        return flags
