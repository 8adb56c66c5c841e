"""Build a capture index sorted by URL key and timestamp using an external merge sort.

Each task sorts its partition into a run. The runs are range-partitioned into ranges of bounded size, and a loser tree
merges the run segments within each range. The sort key includes the timestamp and archive location, so the captures of
a hot URL can span multiple ranges instead of skewing one.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.llm.frames import null_to_empty, columns_except
from coilyard.operators.partitioning import broadcast_if_small, task_count
from coilyard.workspace import materialize

# Regex groups: host (without user info, "www" or default port), path and query string.
URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(?:80|443))?(?=[/?#]|\z))?"
    r"([^?#]*)\??([^#]*)"
)
RANGE_CAPTURES = 100_000

_KEY = ["url_key", "_time", "_page", "archive", "offset"]
_ADDED = [
    "url_key",
    "position",
    "capture_no",
    "_time",
    "_page",
    "_run",
    "_line",
    "_range",
]


def url_key(url: Column | str) -> Column:
    """Convert a URL to SURT form, e.g. ``org,example)/path?a=1&b=2``, so that pages of the same site sort together.

    Lowercases the URL, sorts its query parameters and strips the scheme, user info, ``www``, default port and fragment.
    """
    host, path, query = (
        F.regexp_extract(F.lower(null_to_empty(url)), URL_PARTS, group)
        for group in (1, 2, 3)
    )
    reversed_host = F.when(
        host != "",
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")")),
    )
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    return F.concat_ws(
        "",
        reversed_host,
        F.when((host != "") & (path == ""), "/").otherwise(path),
        sorted_query,
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs with about log2(k) comparisons per item. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner only updates its path to the root.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_idx: int) -> tuple:
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, None, run_idx

    winners = [None] * k + [next_entry(run_idx) for run_idx in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_idx = winners[1] if k else (True, None, 0)
    while not is_exhausted:
        yield item
        candidate, node = next_entry(run_idx), k + run_idx
        while node := node // 2:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
        is_exhausted, item, run_idx = candidate


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range's sorted runs, which arrive consecutively, and add range-local row and per-URL capture numbers."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    keys = list(zip(*(table[name].to_pylist() for name in _KEY), range(len(table))))
    run_offsets = np.flatnonzero(
        np.diff(table["_run"].to_numpy(), prepend=-1, append=-1)
    ).tolist()
    merged = list(
        loser_tree_merge([keys[start:end] for start, end in pairwise(run_offsets)])
    )
    position = np.arange(len(merged))
    is_first_capture = np.array(
        [True, *(prev_key[0] != key[0] for prev_key, key in pairwise(merged))]
    )
    capture_no = position - np.maximum.accumulate(position * is_first_capture)
    table = table.take([key[-1] for key in merged])
    yield from table.append_column("position", [position]).append_column(
        "capture_no", [capture_no]
    ).to_batches()


def index_captures(records: DataFrame) -> DataFrame:
    """Add ``url_key``, ``position`` and ``capture_no`` columns to records read without payloads.

    ``position`` is the zero-based global row number ordered by URL key and ``captured_at``; ``capture_no`` is the row
    number within each key. Ties are broken by ``page_id``, ``archive`` and ``offset``. A null URL maps to the empty
    key, and null timestamps and ids sort first. Existing columns with these three names are replaced. Empty input
    returns an empty result.
    """
    input_cols = columns_except(records, _ADDED)
    min_long = F.lit(-(2**63))
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("captured_at")
    )
    keyed = records.select(*input_cols).withColumns(
        {
            "url_key": url_key("url"),
            "_time": F.coalesce(epoch_micros, min_long),
            "_page": F.coalesce("page_id", min_long),
        }
    )
    run_cols = {
        "_run": F.spark_partition_id(),
        "_line": F.monotonically_increasing_id(),
    }
    runs = materialize(keyed.sortWithinPartitions(*_KEY).withColumns(run_cols))

    n_ranges = max(task_count(records.sparkSession), runs.count() // RANGE_CAPTURES)
    partitioned = runs.repartitionByRange(n_ranges, *_KEY).sortWithinPartitions("_line")
    merged = partitioned.mapInArrow(
        _merge_range, f"{runs.schema.toDDL()}, position long, capture_no long"
    )
    merged = materialize(merged.withColumn("_range", F.spark_partition_id()))

    offsets = broadcast_if_small(materialize(_range_offsets(merged)))
    capture_offset = F.when(
        merged["url_key"] == offsets["open_key"], offsets["open_captures"]
    ).otherwise(0)
    return merged.join(offsets, "_range").select(
        *(merged[f"`{name}`"] for name in records.select(*input_cols).columns),
        "url_key",
        (F.col("position") + offsets["rows_before"]).alias("position"),
        (F.col("capture_no") + capture_offset).alias("capture_no"),
    )


def _range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, return the row count of all preceding ranges, their last URL key and its capture count so far."""
    last_rows = merged.groupBy("_range").agg(
        F.max(F.struct("position", "url_key", "capture_no")).alias("last")
    )
    range_window = Window.orderBy("_range")
    key_window = Window.partitionBy("last.url_key").orderBy("_range")
    last_rows = last_rows.withColumn(
        "captures", F.sum(F.col("last.capture_no") + 1).over(key_window)
    )
    n_rows = F.col("last.position") + 1
    return last_rows.select(
        "_range",
        (F.sum(n_rows).over(range_window) - n_rows).alias("rows_before"),
        F.lag("last.url_key").over(range_window).alias("open_key"),
        F.lag("captures").over(range_window).alias("open_captures"),
    )
