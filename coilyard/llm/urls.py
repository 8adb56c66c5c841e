"""URL filtering with explicit rules, falling back to a per-host tree of path templates learned from labels.

The tree is built one path segment at a time. Variable segments become wildcards, and sibling branches with
statistically indistinguishable labels are merged along with their subtrees. A template is rejected if its smoothed
bad-label rate is high. Branch depth is limited only by minimum support. URLs are pre-aggregated by path shape, so the
cost of a skewed host depends on its number of distinct shapes rather than its page count. Joins salt the nodes that
have many shapes, and a node's children are never collected into a single task.
"""

import string
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_struct
from coilyard.llm.frames import let, columns_except
from coilyard.operators.partitioning import join_lookup
from coilyard.workspace import materialize, staged

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# The variable parts of a segment: UUIDs, long hexadecimal IDs and numbers.
VARIABLE_PART_PATTERN = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}|[0-9]+"
)

# A path with more repeated segments than this is treated as a crawler loop, and its segments are deduplicated.
MAX_REPEATS = 8

# A segment shared by fewer of a node's URLs than this is treated as variable (e.g. a title or username).
MIN_SUPPORT = 5

# Siblings are bucketed into bands by bad-label rate, and merged unless a z-test finds a significant difference.
MIN_LABELS = 3
N_BANDS = 20
SIGNIFICANT_Z = 1.96

# Purity is smoothed with PRIOR_LABELS pseudo-counts at the bad-label rate of the rest of the parent node. Each
# unlabelled URL counts as a 50% bad label with UNLABELLED_WEIGHT, so a few labels cannot dominate a large template.
PRIOR_LABELS = 2.0
UNLABELLED_WEIGHT = 0.05
REJECT_PURITY = 0.8

_COUNTS = ("n_urls", "n_labelled", "n_bad")
_NODE_KEYS = ["host", "template"]
_NO_BAND = -1


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column | str) -> Column:
    """Parse a URL into a struct of ASCII-lowercased ``host`` and ``path``, both empty if it is null or lacks ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return make_struct(
        host=F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
    )


def match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    candidates = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            make_struct(rule=rule.host + rule.path, verdict=rule.verdict),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    reject_purity: float = REJECT_PURITY,
    url_col: str = "url",
) -> DataFrame:
    """Classify URLs, adding or overwriting ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    A URL is labelled by its matching rule, falling back to ``is_bad`` (null if unknown). A URL that matches no rule
    is blocked if its template's purity is at least ``reject_purity``. Block rules win ties between equal-length rules.
    Null and malformed URLs are grouped under the empty host, and long URLs are not truncated. Duplicate rows are
    preserved and counted individually. Empty input returns an empty result.
    """
    label = F.lit(is_bad).cast("boolean").alias("is_bad")
    parsed = pages.select(
        F.struct(*columns_except(pages, [])).alias("page"),
        label,
        F.inline(F.array(split_url(url_col))),
    )
    parsed = parsed.withColumns(
        {
            "ruling": match_longest_rule(F.col("host"), F.col("path"), rules),
            "shape": _path_shape("path"),
        }
    )
    labelled = parsed.withColumn(
        "is_bad", F.coalesce(F.col("ruling.verdict") == BLOCK, "is_bad")
    )
    shapes = labelled.groupBy("host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    scored = join_lookup(parsed, _infer_templates(shapes), ["host", "shape"])
    verdict = F.coalesce(
        "ruling.verdict",
        F.when(F.col("purity") >= reject_purity, BLOCK).otherwise(ALLOW),
    )
    added_cols = [
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    ]
    added_names = scored.select(*added_cols).columns
    passthrough_cols = (
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_names
    )
    return scored.select(*passthrough_cols, *added_cols)


def _path_shape(path_col: str) -> Column:
    """Split a path into segments, replacing variable parts with ``*`` and crawler-loop repeats with ``**``."""

    def collapse_loops(segments: Column) -> Column:
        distinct = F.array_distinct(segments)
        is_loop = F.size(segments) - F.size(distinct) > MAX_REPEATS
        return F.when(is_loop, F.array_append(distinct, "**")).otherwise(segments)

    return let(
        F.regexp_extract_all(
            F.regexp_replace(path_col, VARIABLE_PART_PATTERN, "*"), F.lit("[^/]+"), 0
        ),
        collapse_loops,
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]


def _infer_templates(shapes: DataFrame) -> DataFrame:
    """Infer the ``template`` and ``purity`` of each host's path shapes, iterating on each until its ``rest`` is empty."""
    zero_counts = make_struct(**dict.fromkeys(_COUNTS, F.lit(0).cast("long")))
    root_state = {
        "template": F.lit(""),
        "rest": F.col("shape"),
        "node": zero_counts,
        "parent": zero_counts,
    }
    frontier = shapes.withColumns(root_state)
    completed = []
    has_remaining = F.size("rest") > 0
    while True:
        with staged(frontier) as level:
            descended = materialize(_descend_common_prefix(level))
        completed.append(descended.filter(~has_remaining))
        pending = descended.filter(has_remaining).withColumn(
            "segment", F.get("rest", 0)
        )
        if pending.isEmpty():
            break
        frequent = materialize(
            pending.groupBy(*_NODE_KEYS, "segment")
            .agg(*_sums())
            .filter(F.col("n_urls") >= MIN_SUPPORT)
        )
        assigned = join_lookup(
            pending, _assign_branches(frequent), [*_NODE_KEYS, "segment"], "left"
        )
        template = F.concat_ws("/", "template", F.coalesce("branch", F.lit("*")))
        frontier = assigned.withColumns(
            {"template": template, "rest": _remaining_segments(1)}
        ).select(descended.columns)

    completed = reduce(DataFrame.unionByName, completed)
    scored = _enter_nodes(
        join_lookup(
            completed,
            completed.groupBy(*_NODE_KEYS).agg(F.struct(*_sums()).alias("entered")),
            _NODE_KEYS,
        )
    )
    return scored.select(
        "host",
        "shape",
        F.regexp_replace("template", "^$", "/").alias("template"),
        _purity(),
    )


def _remaining_segments(n_segments: Column | int) -> Column:
    return F.slice("rest", n_segments + 1, F.size("rest"))


def _enter_nodes(shapes: DataFrame) -> DataFrame:
    """Set ``node`` to the ``entered`` counts, and ``parent`` to those of the nearest ancestor with more URLs."""
    parent = F.when(
        F.col("node.n_urls") > F.col("entered.n_urls"), F.col("node")
    ).otherwise(F.col("parent"))
    return (
        shapes.withColumn("parent", parent)
        .withColumn("node", F.col("entered"))
        .drop("entered")
    )


def _descend_common_prefix(shapes: DataFrame) -> DataFrame:
    """Advance each node past its shapes' common prefix. Below ``MIN_SUPPORT``, collapse the remainder to ``**``."""
    mismatches = F.zip_with(
        F.min("rest"), F.max("rest"), lambda left, right: ~left.eqNullSafe(right)
    )
    prefix_length = (
        (F.array_position(F.array_append(mismatches, True), True) - 1)
        .cast("int")
        .alias("n_shared")
    )
    nodes = shapes.groupBy(*_NODE_KEYS).agg(
        F.struct(*_sums()).alias("entered"), prefix_length
    )
    should_prune = (F.col("node.n_urls") < MIN_SUPPORT) & (F.size("rest") > 0)
    consumed = F.when(should_prune, F.lit(["**"])).otherwise(
        F.slice("rest", 1, F.col("n_shared"))
    )
    remaining = _remaining_segments(
        F.when(should_prune, F.size("rest")).otherwise(F.col("n_shared"))
    )
    descended = _enter_nodes(join_lookup(shapes, nodes, _NODE_KEYS)).withColumn(
        "template", F.concat_ws("/", "template", consumed)
    )
    return descended.withColumn("rest", remaining).drop("n_shared")


def _purity() -> Column:
    node_counts = {name: F.col("node")[name] for name in _COUNTS}
    other_counts = {
        name: F.greatest(F.col("parent")[name] - count, F.lit(0))
        for name, count in node_counts.items()
    }
    prior = (other_counts["n_bad"] + 1) / (other_counts["n_labelled"] + 2)
    unlabelled_weight = UNLABELLED_WEIGHT * (
        node_counts["n_urls"] - node_counts["n_labelled"]
    )
    purity = (node_counts["n_bad"] + PRIOR_LABELS * prior + unlabelled_weight / 2) / (
        node_counts["n_labelled"] + PRIOR_LABELS + unlabelled_weight
    )
    return purity.alias("purity")


def _assign_branches(children: DataFrame) -> DataFrame:
    """Map each frequent segment to a ``branch``: the segment itself, or ``{first..last}`` if merged with siblings."""
    band = F.when(
        F.col("n_labelled") >= MIN_LABELS,
        F.floor(N_BANDS * F.col("n_bad") / F.col("n_labelled")),
    )
    children = children.withColumn("band", band.otherwise(_NO_BAND))
    bands = (
        children.filter(F.col("band") != _NO_BAND)
        .groupBy(*_NODE_KEYS, "band")
        .agg(*_sums(), F.min("segment").alias("first"), F.max("segment").alias("last"))
    )
    group = F.struct(
        F.array("band").alias("bands"), "n_labelled", "n_bad", "first", "last"
    )
    nodes = bands.groupBy(*_NODE_KEYS).agg(
        F.sort_array(F.collect_list(group)).alias("groups")
    )
    # The cast makes every field nullable to match the schema of a pooled group.
    groups = F.col("groups").cast(nodes.schema["groups"].dataType.simpleString())
    merged = nodes.select(
        *_NODE_KEYS,
        F.inline(
            F.aggregate(F.slice(groups, 2, N_BANDS), F.slice(groups, 1, 1), _merge_band)
        ),
    )
    branch_name = F.expr(
        "IF(first = last, first, format_string('{%s..%s}', first, last))"
    )
    branch_lookup = merged.select(
        *_NODE_KEYS, F.explode("bands").alias("band"), branch_name.alias("branch")
    )
    return join_lookup(children, branch_lookup, [*_NODE_KEYS, "band"], "left").select(
        *_NODE_KEYS, "segment", F.coalesce("branch", "segment").alias("branch")
    )


def _merge_band(groups: Column, band: Column) -> Column:
    """Merge the next band into the last group, or start a new group if their bad-label rates differ significantly."""
    last = F.element_at(groups, -1)
    n_labelled = last["n_labelled"] + band["n_labelled"]
    n_bad = last["n_bad"] + band["n_bad"]
    pooled_rate = n_bad / n_labelled
    rate_diff = band["n_bad"] / band["n_labelled"] - last["n_bad"] / last["n_labelled"]
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / last["n_labelled"] + 1 / band["n_labelled"])
    )
    pooled = make_struct(
        bands=F.concat(last["bands"], band["bands"]),
        n_labelled=n_labelled,
        n_bad=n_bad,
        first=F.least(last["first"], band["first"]),
        last=F.greatest(last["last"], band["last"]),
    )
    return F.when(
        rate_diff * rate_diff > SIGNIFICANT_Z**2 * variance,
        F.array_append(groups, band),
    ).otherwise(F.array_append(F.slice(groups, 1, F.size(groups) - 1), pooled))
