"""Arrow and NumPy helpers for the work that corpus operators do inside tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The text that is worked on at once. Arrays with an entry per character take some twenty times as much.
SLICE_BYTES = 3 * 2**20


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Consecutive ranges of rows with about ``size`` bytes each. A longer text is never cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    part = (np.cumsum(lengths) - lengths) // size
    return [
        slice(*ends)
        for ends in pairwise(
            [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(texts)]
        )
    ]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Python strings, of which a null is an empty one."""
    return texts.fill_null("").to_pylist()


def batched_text_udf(
    helper: Callable, returns: str, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """A Column function of one text column, from a helper that maps a list of texts to as many values."""
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    def work_through(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(helper(to_python_strings(texts[rows])), arrow_type)
            for rows in slices(texts, size)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return F.arrow_udf(work_through, data_type)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches sorted by a numeric ``key``, recut so that the rows of one key stay together."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        held = table[cut:].to_batches()
        if cut:
            yield table[:cut]
    if held:
        yield pa.Table.from_batches(held)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after a zero, and the places of those zeros. A last zero ends the array."""
    codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le"), np.int32)
    return codes, np.cumsum([0, *(len(text) + 1 for text in texts)])


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive bounds as binary values, without a copy."""
    offsets = (bounds * data.itemsize).astype(np.int64, copy=False)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def from_binary_array(values: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``cut_bytes`` for a newly built array: its contents end to end, and the bounds."""
    _, offsets, data = values.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(values) + 1) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data or b"", dtype, bounds[-1]), bounds


class CharacterTable:
    """A function from characters to numbers from 0, applied to arrays of code points and asked once about each."""

    def __init__(self, describe: Callable[[str], int], dtype: type):
        self.describe = describe
        self.known = np.full(sys.maxunicode + 1, -1, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        values = self.known.take(codes)
        if values.min(initial=0) >= 0:
            return values
        for code in np.flatnonzero(np.bincount(codes[values < 0])).tolist():
            self.known[code] = self.describe(chr(code))
        return self.known.take(codes)
