"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its beginnings,
modulo a prime. Two entries give the hash of the span between them, so the
equality of any two spans takes constant time, and the longest common
extension of two places a binary search.

A fingerprint is the hash of the whole text and the smallest hashes of its
spans of ``SPAN`` characters. Texts that share many spans share many of these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Characters in a span; smallest span hashes kept in a fingerprint.
SPAN, KEPT = 12, 64

# Two primes below 2**31 with a base for each, so products fit 64 bits.
PRIMES = ((2_147_483_647, 1_000_003), (2_147_483_629, 69_069_069))


class _Powers:
    """Powers of a base and of its inverse, extended when a longer text comes."""

    def __init__(self, prime: int, base: int):
        self.prime, self.steps = prime, (base, pow(base, -1, prime))
        self.tables = [np.ones(1, np.int64), np.ones(1, np.int64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < n:
            k = len(self.tables[0])
            self.tables = [np.concatenate([t, t * pow(step, k, self.prime) % self.prime])
                           for t, step in zip(self.tables, self.steps)]
        return self.tables[0][:n], self.tables[1][:n]


_POWERS = [_Powers(*p) for p in PRIMES]


class PrefixHashes:
    """Prefix arrays of one text, by code point."""

    def __init__(self, text: str, moduli: int = len(PRIMES)):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) + 1
        self.size, self.sums = len(codes), []
        for powers in _POWERS[:moduli]:
            sums = np.zeros(self.size + 1, np.int64)
            np.cumsum(codes * powers.upto(self.size)[0] % powers.prime, out=sums[1:])
            self.sums.append(sums)

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """The hash of ``text[start:end]``, wherever it lies."""
        return tuple(int(s[end] - s[start]) % p.prime * int(p.upto(start + 1)[1][start]) % p.prime
                     for s, p in zip(self.sums, _POWERS))

    def spans(self, size: int) -> np.ndarray:
        """The hashes, modulo the first prime, of all spans of ``size`` characters."""
        sums, powers = self.sums[0], _POWERS[0]
        n = self.size - size + 1
        return (sums[size:] - sums[:n]) % powers.prime * powers.upto(n)[1] % powers.prime

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many characters from ``start`` equal those of ``other`` from ``at``."""
        low, high = 0, min(self.size - start, other.size - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(at, at + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _scattered(hashes: np.ndarray) -> np.ndarray:
    """The hashes spread over 32 bits, so that the smallest are a fair sample of the spans."""
    x = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def fingerprint_text(text: str) -> str:
    """Hexadecimal: 16 digits for the whole text, then 8 for each kept span hash, ascending."""
    hashes = PrefixHashes(text)
    whole = "".join(f"{h:08x}" for h in hashes.span(0, hashes.size))
    spans = _scattered(hashes.spans(min(SPAN, hashes.size))) if hashes.size else np.zeros(0, np.uint32)
    count = KEPT
    while True:  # repeated spans count once, so look further until enough differ
        kept = np.unique(np.partition(spans, count)[:count] if count < len(spans) else spans)
        if len(kept) >= KEPT or count >= len(spans):
            return whole + kept[:KEPT].astype(">u4").tobytes().hex()
        count *= 4


def likeness_of(a: str, b: str) -> float:
    """The share of spans that two fingerprinted texts have in common: 0 to 1, 1 for equal texts.

    The smallest hashes of both texts together are a sample of all their
    spans; those in both fingerprints are common. With j of the union in
    common, 2j / (1 + j) of a text's spans are.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), ">u4") for f in (a, b))
    union = np.union1d(x, y)[:max(1, min(KEPT, max(len(x), len(y))))]
    common = len(np.intersect1d(np.intersect1d(x, y, True), union, True)) / max(1, len(union))
    return 2 * common / (1 + common)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column function: the fingerprint of a whole text; a null text counts as empty."""
    return pa.array([fingerprint_text(t.as_py() or "") for t in texts], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Column function: the likeness of two fingerprints, null where either is null."""
    return pa.array([None if x is None or y is None else likeness_of(x, y)
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
