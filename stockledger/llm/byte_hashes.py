"""Hashes of the words and of all fixed-size windows of a text's bytes, computed as arrays.

Prefix sums of ``letter * base**place`` modulo 2**64 give the hash of any span
from two entries, so each function below is a handful of numpy operations.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking odd number for each byte value.
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the tables grow with the longest text seen."""
    while len(_powers[0]) < n:
        k = len(_powers[0])
        for i, step in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(step, k, 2**64))])
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(data: bytes) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[np.frombuffer(data, np.uint8)] * _upto(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span ``[start, end)``; equal bytes have equal hashes wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * _upto(len(sums))[1][starts])


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all windows of ``size`` bytes, by start."""
    n = len(sums) - size
    return mixed((sums[size:] - sums[:n]) * _upto(len(sums))[1][:n])


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes other than space and 0x09 to 0x0D."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of each word."""
    return span_hashes(prefix_sums(data), *word_edges(data))
