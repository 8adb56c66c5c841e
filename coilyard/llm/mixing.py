"""Mix sources by target weight, keeping their proportions consistent throughout the training stream.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into
fixed-size blocks. The stream is a sequence of slots. Slot i is assigned to the source whose cumulative-weight interval
contains the fractional part of (i + 1) times the golden ratio, and a source's k-th slot receives its k-th block.

Implemented entirely in Spark SQL over ids and sizes. Running totals are computed in two stages, so a window partition
holds only the square root of a source's row count, regardless of skew, or one range partition of the sources,
regardless of how many there are.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.draws import uniform_draw
from coilyard.functions.records import positions
from coilyard.llm.frames import deduplicate_by_key, columns_except, words
from coilyard.operators.partitioning import join_materialised_lookup, broadcast_if_small
from coilyard.workspace import materialize

GOLDEN_RATIO_CONJUGATE = Decimal("0.618033988749894848")
MAX_EPOCHS = 3
BLOCK_TOKENS = 1024

# The point-in-interval join uses cells of the unit interval as its join key: one per source, and at least this many.
MIN_CELLS = 4096

# A mapping from source to weight, or a sequence cycled over the sources sorted by name, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources into a training stream.

    - ``sizes``: each ``doc_id`` with its ``source`` and ``size``, and its source's ``source_size`` and ``target``.
    - ``pieces``: the stream's segments. Each holds ``n_tokens`` of a ``doc_id`` starting at ``first_token``, is placed
      at token ``slot_offset`` of its ``slot``, and belongs to one ``epoch`` of its source. All indices are zero-based.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the number of tokens sampled from each document, including repeats."""
        token_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("taken")
        )
        return self.sizes.join(token_counts, "doc_id", "left").fillna({"taken": 0})

    def documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its starting ``slot`` and ``slot_offset``.

        ``taken`` is the document's size, or less for the one document truncated at its source's target. These four
        columns replace any existing columns with the same names.
        """
        start_position = F.min(F.struct("slot", "slot_offset")).alias("begins")
        doc_epochs = self.pieces.groupBy("doc_id", "epoch").agg(
            start_position, F.sum("n_tokens").alias("taken")
        )
        doc_epochs = materialize(
            doc_epochs.select("doc_id", "epoch", "begins.*", "taken")
        )
        docs = self.docs.select(*columns_except(self.docs, doc_epochs.columns[1:]))
        return docs.join(broadcast_if_small(doc_epochs), "doc_id")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_tokens: int = BLOCK_TOKENS,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``budget_fraction`` times the total token count. ``size`` defaults to a document's word count.

    The budget is allocated by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess
    is redistributed to the other sources. Every source contributes exactly its target, rounded to a whole token; its
    last block may be partial, and the last few slots may be empty. Results are deterministic for a given ``seed``,
    with ties broken by id.

    A null source is treated as a separate source, and sources missing from a weight mapping get weight 0. Null and
    empty texts have size 0 and are never sampled. Rows are deduplicated by ``doc_id``, and null ids are dropped.
    Long texts span as many blocks as needed. Empty input gives an empty mix.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    size = F.size(words("text")) if size is None else F.greatest(size, F.lit(0))
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.cast("long").alias("size"))
    )
    sources = materialize(
        _allocate_source_quotas(
            doc_sizes, weights, budget_fraction, max_epochs, block_tokens
        )
    )
    # Wrap the source in an array to make the join null-safe.
    join_key = F.array("source")
    docs_with_quotas = join_materialised_lookup(
        doc_sizes.withColumn("name", join_key),
        sources.withColumn("name", join_key).drop("source"),
        ["name"],
    )
    segments = _split_into_blocks(docs_with_quotas, block_tokens, seed).join(
        _slots(sources), ["source_no", "block"]
    )
    return MixPlan(
        docs,
        docs_with_quotas.select("doc_id", "source", "size", "source_size", "target"),
        segments.select(
            "slot", "slot_offset", "doc_id", "epoch", "first_token", "n_tokens"
        ),
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("there must be weights, all finite and not negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.get(
        F.lit([float(value) for value in values]),
        (F.col("source_no") % len(values)).cast("int"),
    )


def _allocate_source_quotas(
    doc_sizes: DataFrame,
    weights: Weights,
    budget_fraction: float,
    max_epochs: int,
    block_tokens: int,
) -> DataFrame:
    """Compute each source's ``target``, integer token ``quota``, ``n_blocks`` and cumulative ``blocks_before``."""
    weight = _source_weight(weights)
    source_order = F.asc_nulls_last("source")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    partitioned = materialize(
        sources.repartitionByRange(source_order).withColumn(
            "page", F.spark_partition_id()
        )
    )
    indexed = _with_running_total(
        partitioned, [], [source_order], F.lit(1)
    ).withColumnRenamed("before", "source_no")
    capacity = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    weighted = materialize(indexed.withColumns({"weight": weight, "room": capacity}))
    target = F.least(
        F.col("room").cast("double"),
        F.col("weight") * _solve_tokens_per_weight(weighted, budget_fraction),
    )
    quotas = (
        weighted.withColumn("target", target)
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_tokens))
    )
    with_offsets = _with_running_total(quotas, [], ["source_no"], F.col("n_blocks"))
    return with_offsets.withColumnRenamed("before", "blocks_before").drop(
        "page", "weight", "room"
    )


def _solve_tokens_per_weight(sources: DataFrame, budget_fraction: float) -> float:
    """Solve for the tokens per unit of ``weight`` that meet the budget, with each source capped at its ``room``.

    Each iteration distributes the remaining budget among the unsaturated sources. This halves either the unsaturated
    weight or the token shortfall, so few iterations are needed. Each collects one row per distinct weight.
    """
    rate = 0.0
    while True:
        is_saturated = F.col("room") <= rate * F.col("weight")
        saturated_tokens = F.sum(
            F.when(is_saturated, F.col("room")).otherwise(0)
        ).alias("given")
        aggregates = [
            F.sum("source_size").alias("size"),
            saturated_tokens,
            F.count_if(~is_saturated).alias("n_open"),
        ]
        groups = sources.groupBy("weight").agg(*aggregates).collect()
        remaining_budget = budget_fraction * sum(row.size for row in groups) - sum(
            row.given for row in groups
        )
        unsaturated_weight = math.fsum(row.weight * row.n_open for row in groups)
        if not unsaturated_weight or remaining_budget / unsaturated_weight <= rate:
            return rate
        rate = remaining_budget / unsaturated_weight


def _with_running_total(
    df: DataFrame, group_cols: list[str], order_by: list[Column | str], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``value`` per group. ``page`` must not decrease in sort order."""
    page_keys = [*group_cols, "page"]
    page_totals = df.groupBy(*page_keys).agg(F.sum(value).alias("total"))
    page_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("page")
    ) - F.col("total")
    local_offset = (
        F.sum(value).over(Window.partitionBy(*page_keys).orderBy(*order_by)) - value
    )
    with_offsets = df.join(
        page_totals.select(*page_keys, page_offset.alias("before")), page_keys
    )
    return with_offsets.withColumn("before", F.col("before") + local_offset)


def _split_into_blocks(
    docs_with_quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Split documents into segments at the ``block`` boundaries of each source's stream, reshuffling every epoch."""
    n_epochs = F.ceil(F.try_divide("quota", "source_size")).cast("int")
    doc_epochs = (
        docs_with_quotas.filter(F.col("size") > 0)
        .withColumn("epoch", F.explode(positions(n_epochs)))
        .withColumn("draw", uniform_draw(seed, "mix", "doc_id", "epoch"))
        .withColumn("page", F.floor(F.col("draw") * F.sqrt("n_docs")))
    )
    spans = _with_running_total(
        doc_epochs, ["source_no", "epoch"], ["draw", "doc_id"], F.col("size")
    )
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    spans = spans.withColumns(
        {"start": start, "end": F.least(start + F.col("size"), "quota")}
    ).filter("start < end")
    segments = spans.selectExpr(
        "*",
        f"explode(sequence(start div {block_tokens}, (end - 1) div {block_tokens})) AS block",
    )
    block_start = F.col("block") * block_tokens
    segment_start = F.greatest("start", block_start)
    return segments.select(
        "source_no",
        "block",
        (segment_start - block_start).alias("slot_offset"),
        "doc_id",
        "epoch",
        (segment_start - F.col("start")).alias("first_token"),
        (F.least("end", block_start + block_tokens) - segment_start).alias("n_tokens"),
    )


def _slots(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each source.

    The largest gap between n golden-ratio points is below 2 / n, so generating twice as many points as blocks gives
    every source enough slots. Its blocks fall in the first half, except for a few that make up its shortfall there.
    """
    n_blocks, n_sources = sources.agg(
        F.zeroifnull(F.sum("n_blocks")), F.count("*")
    ).first()
    cell_size = n_blocks // max(n_sources, MIN_CELLS) + 1
    cells = F.expr(
        f"sequence(blocks_before div {cell_size}, (blocks_before + n_blocks - 1) div {cell_size})"
    )
    intervals = sources.filter("n_blocks > 0").select(
        "source_no", "blocks_before", "n_blocks"
    )
    intervals = intervals.withColumn("cell", F.explode(cells))

    fraction = (
        (F.col("slot") + 1).cast("decimal(15, 0)") * F.lit(GOLDEN_RATIO_CONJUGATE) % 1
    )
    points = sources.sparkSession.range(2 * n_blocks).toDF("slot")
    points = points.withColumn(
        "point", F.floor(fraction * F.lit(Decimal(n_blocks))).cast("long")
    )
    assignments = (
        points.withColumn("cell", F.expr(f"point div {cell_size}"))
        .join(broadcast_if_small(intervals), "cell")
        .filter("point >= blocks_before AND point < blocks_before + n_blocks")
        .selectExpr(
            "source_no", "slot", f"slot div {math.isqrt(2 * n_blocks) + 1} AS page"
        )
    )
    return _with_running_total(
        assignments, ["source_no"], ["slot"], F.lit(1)
    ).selectExpr("source_no", "before AS block", "slot")
