"""Words of whole texts as numpy arrays.

A column of texts arrives in a task as one Arrow buffer of UTF-8 bytes.
Words, lines and their 64-bit hashes are found over that buffer at once, so
no Python code runs per word. Nothing is cut: texts are processed in slices
of whole rows, and a text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 512 << 10

_BYTES = np.arange(256)
#: Bytes of words that ASCII white space separates.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Bytes of words made of ASCII letters, digits and all other characters beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | np.isin(_BYTES, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])
#: Bytes of lines.
LINES = _BYTES != 10

_BASE = 0x9E3779B97F4A7C15


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches with column numbers for names, so that equal names do not matter."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])


def hash_fold(column: str, modulus: int) -> Column:
    """Fold number of a row: CRC-32 of the id's decimal text modulo ``modulus``."""
    return F.crc32(F.col(column).cast("string")) % modulus


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of consecutive rows with about SLICE_BYTES of
    text. Row i's text is ``bytes[offsets[i]:offsets[i + 1]]``; a null text
    has no bytes."""
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "").cast(pa.large_string())
        _, starts, content = column.buffers()
        if not len(column):
            continue
        starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, side="right")) - 1)
            lo, hi = starts[row], starts[end]
            yield batch.slice(row, end - row), data[lo:hi], starts[row:end + 1] - lo
            row = end


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the maximal runs of ``member`` bytes, none
    across two rows, and per row the index of its first run (one more
    entry closes the last row)."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    at, to = offsets[:-1][filled], offsets[1:][filled] - 1
    first[at], last[to] = inside[at], inside[to]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


class SpanHasher:
    """64-bit hashes of byte spans from one running sum over the buffer.
    With ``fold_case`` ASCII capitals count as small letters."""

    def __init__(self, fold_case: bool):
        codes = np.arange(1, 257, dtype=np.uint64)
        if fold_case:
            codes[0x41:0x5B] = codes[0x61:0x7B]
        self.codes = mix64(codes * np.uint64(_BASE))
        self.powers = self.inverses = np.ones(0, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.powers):
            size = max(len(data) + 1, SLICE_BYTES + 1)
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self.inverses[starts])


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
