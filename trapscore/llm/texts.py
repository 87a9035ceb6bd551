"""Words of whole texts as arrays: boundaries, 64-bit hashes and n-gram hashes.

The corpus operators look at every word of every document. They do so inside
``mapInArrow`` tasks on slices of about a megabyte of text, with numpy over the
UTF-8 bytes, so that no Python object is made per word and a task's memory does
not depend on the size of its partition.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapscore.session import checkpoint_root

SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_codes(fold: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold``, A-Z share the codes of a-z."""
    codes = np.random.Generator(np.random.PCG64(20260301)).integers(1, 2**63, 256).astype(np.uint64)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return run(_BASE), run(inverse)


_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


class Words:
    """The words of several texts: ``hashes``, byte spans and ``offsets`` (texts + 1 bounds)."""

    def __init__(self, texts: list[bytes], fold: bool = False):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_starts = np.concatenate(([0], np.cumsum(lengths)))
        self.starts, self.ends = self._spans()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.hashes = self._hash(_CODES[fold])

    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First bytes of all words, and the bytes after their last ones."""
        edges = np.flatnonzero(np.diff(~_IS_SPACE[self.data], prepend=False))
        return edges[0::2], edges[1::2]

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        """Polynomial hash of each word, from differences of a running sum over a block of bytes."""
        out, at = np.empty(len(self.starts), np.uint64), 0
        while at < len(out):
            first = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, first + _BLOCK_BYTES, "right")))
            size = int(self.ends[to - 1] - first)
            if size <= _BLOCK_BYTES:
                if not _POWERS:
                    _POWERS.append(_powers(_BLOCK_BYTES + 1))
                power, inverse = _POWERS[0]
            else:
                power, inverse = _powers(size + 1)
            total = np.zeros(size + 1, np.uint64)
            np.cumsum(codes[self.data[first:first + size]] * power[:size], out=total[1:])
            begin, end = self.starts[at:to] - first, self.ends[at:to] - first
            out[at:to] = (total[end] - total[begin]) * inverse[begin]
            at = to
        return mix(out)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def grams(hashes: np.ndarray, offsets: np.ndarray, width: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word windows inside each text, and the texts' bounds among them.

    With ``skip``, the words of a window lie ``skip`` words apart.
    """
    step = skip + 1
    reach = (width - 1) * step
    n = max(0, len(hashes) - reach)
    total = np.full(n, width * 2654435761 + skip, np.uint64)
    for k in range(width):
        total = (total + hashes[k * step:k * step + n]) * np.uint64(_BASE)
    counts = np.maximum(np.diff(offsets) - reach, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    keep = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    return mix(total[keep]), bounds


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each text; the same for a text wherever it stands in a slice."""
    out = np.zeros(len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values.astype(out.dtype, copy=False), offsets[:-1][full])
    return out


def runs(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of successive runs of texts with at most ``size`` bytes, or one longer text."""
    at = 0
    while at < len(texts):
        to, total = at, 0
        while to < len(texts) and (to == at or total + len(texts[to]) <= size):
            total += len(texts[to])
            to += 1
        yield at, to
        at = to


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text (null: empty)."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        for at, to in runs(texts, size):
            yield batch.slice(at, to - at), texts[at:to]


def remainder(column: str, divisor: int) -> Column:
    """``crc32`` of a column's text modulo ``divisor``: the fold of a row."""
    return F.crc32(F.col(column).cast("string")) % divisor


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on executors that were lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
