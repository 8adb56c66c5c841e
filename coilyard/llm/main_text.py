"""Main-text extraction from web pages using a conditional random field (CRF) over each page's DOM tree.

Each element has a binary label: main text or not. Its features define a unary potential, and a pairwise potential
rewards sharing its parent's label. An upward and a downward pass of sum-product message passing give exact marginals,
used for both extraction and the training gradient. Message passing is vectorized across a batch, level by level.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.llm.batches import batched_text_udf
from coilyard.llm.dom import Page
from coilyard.llm.frames import sample_distinct, with_struct_fields
from coilyard.llm.page_features import EDGE_PRIORS, NODE_PRIORS, PageLayout
from coilyard.workspace import materialize

# Maximum number of labelled training pages, and maximum characters per page.
TRAINING_PAGES = 300
TRAINING_PAGE_CHARS = 100_000

# Strength of the L2 regularization towards the prior weights, relative to the mean log-likelihood per page.
PRIOR_STRENGTH = 0.1
TRAINING_STEPS, STEP_SIZE = 60, 0.3

# A class or id token gets a weight if it occurs in at least NAME_PAGES training pages. It has no informative prior,
# so its prior is centred on 0 and is NAME_FREEDOM times as wide.
NAME_PAGES, NAME_FREEDOM = 3, 3.0

PARSE_BATCH_BYTES = 2**19

FEATURE_INDICES = {name: index for index, name in enumerate(NODE_PRIORS)}
PRIORS = (*NODE_PRIORS.values(), *EDGE_PRIORS.values())


@dataclass(frozen=True)
class ContentModel:
    """CRF weights: one per ``NODE_PRIORS`` feature, ``EDGE_PRIORS`` element kind, and attribute token in ``names``."""

    weights: tuple[float, ...] = PRIORS
    names: tuple[str, ...] = ()


@dataclass(frozen=True)
class Forest:
    """A batch of DOM trees as arrays: ``parent`` and ``kind`` per element, and sparse (``owner``, ``feature``) pairs.

    ``levels`` groups the element indices by depth, starting at depth 1.
    """

    parent: np.ndarray
    kind: np.ndarray
    levels: list[np.ndarray]
    owner: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, layouts: Sequence[PageLayout], vocabulary: Sequence[str]) -> "Forest":
        parent, kind, depth, features = [], [], [], []
        token_indices = {
            token: index for index, token in enumerate(vocabulary, len(PRIORS))
        }
        for layout in layouts:
            root = len(parent)
            for element, names, tokens in zip(
                layout.page.elements, layout.features(), layout.name_features()
            ):
                features += [(len(parent), FEATURE_INDICES[name]) for name in names]
                features += [
                    (len(parent), token_indices[token])
                    for token in sorted(tokens)
                    if token in token_indices
                ]
                depth.append(
                    depth[root + element.parent] + 1 if element.parent >= 0 else 0
                )
                parent.append(root + element.parent if element.parent >= 0 else -1)
            kind += layout.kind
        levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        return cls(
            np.array(parent),
            np.array(kind),
            levels[1:],
            *np.array(features, np.int64).reshape(-1, 2).T,
        )

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's probability of being main text and of sharing its parent's label (0 for a root)."""
        unary = np.bincount(self.owner, weights[self.feature], len(self.parent)).astype(
            float
        )
        return sum_product(
            unary, weights[len(NODE_PRIORS) + self.kind], self.parent, self.levels
        )

    def statistics(
        self, is_main: np.ndarray, agreement: np.ndarray, n_weights: int
    ) -> np.ndarray:
        """Return the sufficient statistic for each weight: observed given labels, or expected given marginals."""
        node_counts = np.bincount(self.feature, is_main[self.owner], n_weights)
        return node_counts + np.bincount(
            len(NODE_PRIORS) + self.kind, agreement, n_weights
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _belief_message(log_odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute a node's log-odds message to a neighbour, given its belief excluding that neighbour's message."""
    return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)


def sum_product(
    unary: np.ndarray,
    coupling: np.ndarray,
    parent: np.ndarray,
    levels: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(node = 1) and P(node = parent) for trees of binary nodes, given unary and coupling log-potentials."""
    belief = unary.copy()
    up_messages = np.zeros(len(unary))
    agreement = np.zeros(len(unary))
    for level in reversed(levels):
        up_messages[level] = _belief_message(belief[level], coupling[level])
        np.add.at(belief, parent[level], up_messages[level])
    for level in levels:
        inside = belief[level]
        outside = belief[parent[level]] - up_messages[level]
        agreement[level] = _sigmoid(
            coupling[level]
            + np.logaddexp(inside + outside, 0)
            - np.logaddexp(inside, outside)
        )
        belief[level] += _belief_message(outside, coupling[level])
    return _sigmoid(belief), agreement


def label_by_markup(
    pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_chars: int = TRAINING_PAGE_CHARS,
    html_col: str = "html",
) -> DataFrame:
    """Build weak labels: sample ``html`` pages and take ``main_text`` from their ``article`` or ``main`` element."""
    page_html = F.col(html_col)
    eligible_pages = pages.filter(
        page_html.rlike(r"(?i)<(article|main)\b")
        & (F.length(page_html) <= max_page_chars)
    )
    label_udf = batched_text_udf(
        lambda batch: [PageLayout(Page(html)).marked_text() for html in batch],
        "string",
        PARSE_BATCH_BYTES,
    )
    sample = sample_distinct(eligible_pages.select(page_html.alias("html")), max_pages)
    return materialize(sample.withColumn("main_text", label_udf("html")))


def _element_labels(layout: PageLayout, main_text: str) -> list[bool]:
    """Label elements that mostly consist of blocks matching ``main_text``, within those blocks' lowest common ancestor.

    Blocks are matched longest first, so that a menu entry does not match the same word in the article.
    """
    page = layout.page
    unmatched_text = f" {' '.join(main_text.split())} "
    texts = page.block_texts(
        [not in_boilerplate for in_boilerplate in layout.in_furniture]
    )
    texts = [
        text or full_text
        for text, full_text in zip(texts, page.block_texts([True] * len(page.elements)))
    ]
    main_chars = [0] * len(page.elements)
    for text, block in sorted(zip(texts, page.blocks), key=lambda pair: -len(pair[0])):
        if text and f" {text} " in unmatched_text:
            unmatched_text = unmatched_text.replace(f" {text} ", " \0 ", 1)
            for index, fragment in block:
                main_chars[index] += len(fragment.strip()) * (
                    " ".join(fragment.split()) in text
                )
    main_chars = page.subtree_sums(main_chars)
    common_ancestor = max(
        index for index, count in enumerate(main_chars) if count == main_chars[0]
    )
    return [
        index >= common_ancestor and 2 * count > layout.n_chars[index]
        for index, count in enumerate(main_chars)
    ]


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_chars: int = TRAINING_PAGE_CHARS,
) -> ContentModel:
    """Fit the CRF weights on a sample of at most ``max_pages`` rows of ``html`` labelled with ``main_text``.

    Each page is used twice, with and without markup hints, so that the model also learns from position and text
    structure. Rows with a null or a value over ``max_page_chars`` are skipped. If none remain, the priors are returned.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    valid_pages = valid_pages.filter(
        F.greatest(F.length("html"), F.length("main_text")) <= max_page_chars
    )
    layouts, labels = [], []
    for html, main_text in sample_distinct(valid_pages, max_pages).collect():
        page = Page(html)
        layouts += [PageLayout(page), PageLayout(page, use_marks=False)]
        labels += 2 * _element_labels(layouts[-2], main_text)
    if not layouts:
        return ContentModel()

    doc_freq = Counter(
        token for layout in layouts for token in set().union(*layout.name_features())
    )
    vocabulary = tuple(
        sorted(token for token, n_pages in doc_freq.items() if n_pages >= NAME_PAGES)
    )
    forest = Forest.of(layouts, vocabulary)
    is_main = np.array(labels)
    is_empty = np.concatenate([layout.n_chars for layout in layouts]) == 0
    for level in forest.levels:
        is_main[level] |= is_empty[level] & is_main[forest.parent[level]]
    weights = prior = np.append(PRIORS, np.zeros(len(vocabulary)))
    scale = np.where(np.arange(len(prior)) < len(PRIORS), 1.0, NAME_FREEDOM)
    grad_sq_sum = np.full(len(prior), 0.01)
    observed = forest.statistics(
        is_main, (is_main == is_main[forest.parent]) & (forest.parent >= 0), len(prior)
    )
    for _ in range(TRAINING_STEPS):
        expected = forest.statistics(*forest.marginals(weights), len(prior))
        gradient = (observed - expected) / len(layouts) - PRIOR_STRENGTH * (
            weights - prior
        ) / scale**2
        grad_sq_sum += gradient**2
        weights = weights + STEP_SIZE * scale * gradient / np.sqrt(grad_sq_sum)
    return ContentModel(tuple(weights.tolist()), vocabulary)


def _extract_batch(batch: list[str], model: ContentModel) -> list[tuple[str, float]]:
    layouts = [PageLayout(Page(html)) for html in batch]
    main_probs, _ = Forest.of(layouts, model.names).marginals(np.array(model.weights))
    results = []
    for layout, probs in zip(
        layouts,
        np.split(main_probs, np.cumsum([len(layout.kind) for layout in layouts])),
    ):
        expected_errors = np.minimum(probs, 1 - probs) @ [
            element.n_chars for element in layout.page.elements
        ]
        results.append(
            (
                layout.page.text((probs > 0.5).tolist()),
                1 - expected_errors / max(layout.n_chars[0], 1),
            )
        )
    return results


def extract_main_text(
    pages: DataFrame, model: ContentModel, html_col: str = "html"
) -> DataFrame:
    """Add each full HTML page's main ``text`` and a ``confidence`` score, replacing any columns with those names.

    The text comes from elements whose main-text probability is strictly above 0.5, with character references decoded
    and blocks joined by a single space. ``confidence`` is the expected fraction of the page's characters that are
    classified correctly. A null page, or one without main text, yields an empty string. Rows are processed
    independently, so duplicates are preserved; empty input gives an empty result.
    """
    return_type = "struct<text: string, confidence: double>"
    extract_udf = batched_text_udf(
        lambda batch: _extract_batch(batch, model), return_type, PARSE_BATCH_BYTES
    )
    return with_struct_fields(pages, extract_udf(html_col))
