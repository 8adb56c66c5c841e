"""Repeatable random draws. A draw is a hash of its keys, so retries, reruns and repartitioning never change it."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A distribution maps a uniform draw on (0, 1) to a value.
Distribution = Callable[[Column], Column]

# Where xxhash64 starts, and the primes that it mixes with.
_XXHASH_SEED = 42
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def uniform_draw(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A number strictly between 0 and 1, independent across seeds, purposes and keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys, F.lit(purpose)), 12)
    return (bits + 0.5) / float(2**52)


def uniform_draws(seed: int, purposes: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """``uniform_draw`` for an array of long keys, by purpose. The numbers are the same for purposes under 32 bytes."""
    literal = np.array([seed], "i4" if -(2**31) <= seed < 2**31 else "i8")
    keyed = extend_xxhash64(extend_xxhash64(np.array([_XXHASH_SEED]), literal), keys)
    return [
        (
            (
                extend_xxhash64(keyed, *_split_hash_words(it.encode())).view("u8") >> 12
            ).view("i8")
            + 0.5
        )
        / 2**52
        for it in purposes
    ]


def _split_hash_words(text: bytes) -> list[np.ndarray]:
    size = next((size for size in (8, 4, 1) if size <= len(text)), 0)
    return (
        [np.frombuffer(text[:size], f"<u{size}"), *_split_hash_words(text[size:])]
        if size
        else []
    )


def extend_xxhash64(hashes: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """From ``xxhash64(...)`` to ``xxhash64(..., value)``, for a short value given as its words of 8, 4 and 1 bytes."""

    def turned(bits: np.ndarray, by: int) -> np.ndarray:
        return bits << by | bits >> 64 - by

    state = hashes.view("u8") + (_P5 + sum(word.itemsize for word in words))
    for word in words:
        bits = word.view(f"u{word.itemsize}").astype("u8", copy=False)
        if word.itemsize == 8:
            state = turned(state ^ turned(bits * _P2, 31) * _P1, 27) * _P1 + _P4
        elif word.itemsize == 4:
            state = turned(state ^ bits * _P1, 23) * _P2 + _P3
        else:
            state = turned(state ^ bits * _P5, 11) * _P1
    for shift, prime in ((33, _P2), (29, _P3)):
        state ^= state >> shift
        state *= prime
    return (state ^ state >> 32).view("i8")


def choice(*values) -> Distribution:
    return lambda draw: F.get(
        F.lit(list(values)), F.floor(draw * len(values)).cast("int")
    )


def discrete_uniform(low: int, high: int, step: int = 1) -> Distribution:
    """Whole numbers from ``low`` to ``high``, both included."""
    return lambda draw: (low + step * F.floor(draw * ((high - low) // step + 1))).cast(
        "int"
    )


def uniform(low: float, high: float) -> Distribution:
    return lambda draw: low + (high - low) * draw


def log_uniform(low: float, high: float) -> Distribution:
    return lambda draw: low * F.pow(high / low, draw)


def log_normal(
    mean: float = 0.0, deviation: float = 1.0, shift: float = 0.0
) -> Distribution:
    """``shift`` plus a value whose logarithm is normal, by the Box-Muller transform."""

    def value(draw: Column) -> Column:
        normal = F.sqrt(-2 * F.log(draw)) * F.cos(
            2 * math.pi * uniform_draw(0, "angle", draw)
        )
        return shift + F.exp(mean + deviation * normal)

    return value


def conditional_distribution(
    setting: str, value, distribution: Distribution
) -> Distribution:
    """A draw that exists only where an earlier setting took ``value``, and is null elsewhere."""
    return lambda draw: F.when(F.col(setting) == value, distribution(draw))
