"""Windowed aggregations that emit one final result when their time bucket closes.

A bucket's deadline is its end plus a delay. Rows logged before it are on time; they are summed in Spark's state store
under a watermark, and evicted with their bucket once any on-time row has a ``ts`` at or past that deadline. All other
rows go to a late-data table. Lateness is derived from each row, so results do not depend on micro-batch boundaries as
long as batches arrive in ``logged_at`` order. Otherwise, a row logged on time may arrive after its bucket has closed.
It is then also treated as late, so every row ends up either in a bucket's metrics or in the late-data table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.clock import (
    BUCKET_SECONDS,
    bucket_start,
    from_event_time,
    to_event_time,
    timestamp_literal,
)
from coilyard.functions.records import create_local_df
from coilyard.mill import DAY_START
from coilyard.operators.rollups import sum_by_bucket
from coilyard.sources.batch_table import BATCH, BatchTable
from coilyard.sources.keyed_table import Partitioning
from coilyard.sources.tables import (
    list_folder,
    publish_document,
    read_text_file,
    read_or_empty,
)
from coilyard.streaming import arrivals
from coilyard.streaming.sinks import Ledger
from coilyard.workspace import persisted

WATERMARK_DELAY = timedelta(hours=2)

_BATCH_METRICS_SCHEMA = (
    "batch long, n_rows long, state_rows long, removed_rows long, dropped_rows long"
)


@dataclass(frozen=True)
class WindowPolicy:
    """Tumbling windows of a fixed-length ``frequency``, aligned to ``offset``, that close ``delay`` after their end."""

    frequency: str = "ShiftWork"
    offset: timedelta = DAY_START
    delay: timedelta = WATERMARK_DELAY

    def __post_init__(self):
        if (
            self.frequency not in BUCKET_SECONDS
            or self.delay < timedelta(0)
            or self.delay.microseconds
        ):
            raise ValueError(
                "closing buckets need a fixed length, and a delay of whole seconds that is not negative"
            )

    def start(self) -> Column:
        return bucket_start(F.col("ts"), self.frequency, self.offset)

    def deadline(self, start: Column) -> Column:
        return start + F.lit(
            timedelta(seconds=BUCKET_SECONDS[self.frequency]) + self.delay
        )

    def is_closed(self, start: Column, max_event_time: datetime) -> Column:
        """Check whether ``max_event_time``, the latest ``ts`` admitted so far, has reached the bucket's deadline."""
        return self.deadline(start) <= timestamp_literal(max_event_time)

    def is_on_time(self) -> Column:
        """Check that a row was logged before its deadline. Future-dated rows fail, so clock skew cannot close buckets."""
        return (F.col("ts") <= F.col("logged_at")) & (
            F.col("logged_at") < self.deadline(self.start())
        )


def rollup_stream(
    stream: DataFrame,
    group_cols: Sequence[str],
    dedup_key: str,
    sum_cols: Sequence[str],
    policy: WindowPolicy = WindowPolicy(),
) -> DataFrame:
    """Sum ``sum_cols`` per group and ``bucket_start`` of ``ts``, for a sink in append mode.

    Rows are deduplicated on ``dedup_key``. Deduplication state is keyed by window rather than by the row's event time,
    so keys are not evicted, and rows are not dropped as late, until the bucket closes.
    """
    event_time_df = stream.withColumn(
        "_time", to_event_time(F.col("ts"), policy.offset)
    )
    watermarked_df = event_time_df.withWatermark(
        "_time", f"{int(policy.delay.total_seconds())} seconds"
    )
    windowed_df = watermarked_df.select(
        F.window("_time", f"{BUCKET_SECONDS[policy.frequency]} seconds"),
        *group_cols,
        dedup_key,
        *sum_cols,
    )
    sums_df = (
        windowed_df.dropDuplicates(["window", dedup_key])
        .groupBy("window", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    return sums_df.select(
        *group_cols,
        from_event_time(F.col("window.start"), policy.offset).alias("bucket_start"),
        *sum_cols,
    )


@dataclass(frozen=True)
class ClosedBucketStore:
    """Tables under ``folder`` for each mill's closed buckets, admitted coils, late coils and batch metrics.

    One streaming query routes incoming coils to the admitted or late table, and a second aggregates the admitted
    ones. The second therefore never receives a row behind its watermark, which Spark would silently drop.

    ``prepare`` adds the ``amounts`` columns, preserving the coil id, mill and both timestamps. ``figures`` derives the
    published metrics from the summed amounts.
    """

    no_coils: DataFrame
    folder: str
    prepare: Callable[[DataFrame], DataFrame]
    amounts: Sequence[str]
    figures: Callable[[], list[Column]]
    closing: WindowPolicy = WindowPolicy()

    @cached_property
    def late(self) -> Ledger:
        return Ledger.like(
            self._no_rows,
            f"{self.folder}/late_coils",
            ["coil_id"],
            Partitioning("Month"),
        )

    @cached_property
    def admitted(self) -> BatchTable:
        return replace(self.late.table, path=f"{self.folder}/admitted_coils")

    def catch_up(self, coils: DataFrame) -> None:
        """Resume from the checkpoints, process all available coils and stop.

        The queries run sequentially, so the second reads only batches that the first will not rewrite.
        """
        arrivals.start(
            self.prepare(coils), self._sort_out, f"{self.folder}/progress/sorted"
        ).awaitTermination()
        if self._clock() == datetime.min:
            return
        reader = self._spark.readStream.schema(self._no_rows.schema)
        admitted_df = reader.parquet(self.admitted.path, recursiveFileLookup=True)
        sums_df = rollup_stream(
            admitted_df, ["mill"], "coil_id", self.amounts, self.closing
        )
        writer = sums_df.select(
            "mill", "bucket_start", *self.figures()
        ).writeStream.trigger(availableNow=True)
        query = writer.start(
            f"{self.folder}/closed",
            "parquet",
            checkpointLocation=f"{self.folder}/progress/closed",
        )
        query.awaitTermination()
        self._record(query.recentProgress)

    def read(self) -> DataFrame:
        """Return all closed buckets with their metrics and ``n_late``. Those with only late coils have null metrics."""
        join_keys = ["mill", "bucket_start"]
        amounts = {name: F.col(name) for name in self.amounts}
        sums_df = sum_by_bucket(
            self._no_rows,
            ["mill"],
            amounts,
            self.closing.frequency,
            self.closing.offset,
        )
        closed_df = read_or_empty(
            self._spark,
            f"{self.folder}/closed",
            sums_df.select(*join_keys, *self.figures()).schema,
        )
        late_by_bucket = self.late.read().groupBy(
            "mill", self.closing.start().alias("bucket_start")
        )
        is_closed = self.closing.is_closed(F.col("bucket_start"), self._clock())
        late_by_bucket = late_by_bucket.agg(F.count("*").alias("n_late")).filter(
            is_closed
        )
        return closed_df.join(late_by_bucket, join_keys, "full").fillna({"n_late": 0})

    @property
    def _spark(self) -> SparkSession:
        return self.no_coils.sparkSession

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.prepare(self.no_coils)

    def _clock(self, batch_id: int | None = None) -> datetime:
        """Read the maximum ``ts`` admitted as of a batch (by default the latest) from that batch's state file."""
        folder = f"{self.folder}/clock"
        if batch_id is None:
            batch_id = max(
                (
                    int(name)
                    for name in list_folder(self._spark, folder)
                    if name.isdecimal()
                ),
                default=-1,
            )
        if batch_id < 0:
            return datetime.min
        return datetime.fromisoformat(
            read_text_file(self._spark, f"{folder}/{batch_id}")
        )

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        """Admit on-time coils for open buckets and route the rest to the late table. Idempotent on replay."""
        max_event_time = self._clock(batch_id - 1)
        is_on_time = self.closing.is_on_time()
        is_admitted = is_on_time & ~self.closing.is_closed(
            self.closing.start(), max_event_time
        )
        with persisted(batch_df):
            admitted_df = batch_df.filter(is_admitted)
            rejected_df = batch_df.filter(~is_admitted)
            # An on-time coil for a closed bucket is not late if it duplicates one already counted in that bucket.
            already_admitted_df = self.admitted.read_days(
                self.admitted.days(rejected_df.filter(is_on_time))
            )
            self.late.append(
                rejected_df.join(already_admitted_df, "coil_id", "left_anti"), batch_id
            )
            self.admitted.write(admitted_df.withColumn(BATCH, F.lit(batch_id)))
            (batch_max_ts,) = admitted_df.agg(F.max("ts")).first()
        publish_document(
            self._spark,
            f"{self.folder}/clock/{batch_id}",
            max(max_event_time, batch_max_ts or max_event_time).isoformat(),
        )

    def _record(self, progress: list) -> None:
        def sum_state_metric(batch, metric_name: str) -> int:
            return sum(
                getattr(operator, metric_name) for operator in batch.stateOperators
            )

        metric_names = ("numRowsTotal", "numRowsRemoved", "numRowsDroppedByWatermark")
        rows = [
            (
                batch.batchId,
                batch.numInputRows,
                *(sum_state_metric(batch, name) for name in metric_names),
            )
            for batch in progress
        ]
        metrics_df = create_local_df(
            self.no_coils.sparkSession, rows, _BATCH_METRICS_SCHEMA
        )
        metrics_df.coalesce(1).write.parquet(f"{self.folder}/batches", "append")
