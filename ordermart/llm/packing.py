"""Packing of tokenized documents into training sequences of one capacity.

Harmonic packing sorts documents into classes by the reciprocal of their
share of the capacity: one that takes between 1 / (k + 1) and 1 / k of it is
of class k, and a sequence of class k takes exactly k such documents. They
always fit, and stay whole. The gap that they leave is filled with parts of
a few documents set aside for that, so all sequences are full and hardly
more documents are cut than there are sequences. A document longer than the
capacity first gives full sequences of its own; its rest is sorted.

Each worker fills its own sequences. It holds back less than one sequence
per class and two of filling. What is left at its end is joined and cut into
full sequences; the last, partly filled one becomes a few short ones whose
lengths are powers of two.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tokens import WordEncoder, text_bytes, vocabulary_path

ID_BYTES = 4
OUTPUT_ROWS = 20_000
OUTPUT_BYTES = 8 << 20


class _Piece(NamedTuple):
    key: object
    start: int
    length: int
    tokens: bytes
    doc_tokens: int

    def part(self, first: int, last: int) -> _Piece:
        """Its tokens from ``first`` up to ``last``, exclusive."""
        return self._replace(start=self.start + first, length=last - first, tokens=self.tokens[first * ID_BYTES:last * ID_BYTES])


class _Filling:
    """Pieces in a row, from which any number of tokens can be taken."""

    def __init__(self, pieces: Iterable[_Piece] = ()):
        self.pieces = deque(pieces)
        self.size = sum(p.length for p in self.pieces)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.size += piece.length

    def take(self, length: int) -> list[_Piece]:
        taken = []
        self.size -= length
        while length:
            piece = self.pieces.popleft()
            if piece.length > length:
                self.pieces.appendleft(piece.part(length, piece.length))
                piece = piece.part(0, length)
            taken.append(piece)
            length -= piece.length
        return taken


class _Sequences:
    """The open sequences of one worker and its finished rows."""

    def __init__(self, capacity: int, first: int):
        self.capacity = capacity
        self.next = first
        self.open: dict[int, list[_Piece]] = {}
        self.filling = _Filling()
        self.rows: list[tuple] = []
        self.held = 0

    def close(self, pieces: list[_Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next, offset))
            offset += piece.length
        self.held += offset * ID_BYTES
        self.next += 1

    def add(self, document: _Piece) -> None:
        whole = document.length - document.length % self.capacity
        for first in range(0, whole, self.capacity):
            self.close([document.part(first, first + self.capacity)])
        if whole == document.length:
            return
        document = document.part(whole, document.length)
        if self.filling.size < self.capacity:
            self.filling.add(document)
            return
        number = self.capacity // document.length
        waiting = self.open.setdefault(number, [])
        waiting.append(document)
        if len(waiting) == number:
            self.close(waiting + self.filling.take(self.capacity - sum(p.length for p in waiting)))
            del self.open[number]

    def finish(self) -> None:
        """Close what is left: full sequences, then one for each binary digit of the rest."""
        left = _Filling(chain(*self.open.values(), self.filling.pieces))
        self.open, self.filling = {}, _Filling()
        while left.size:
            self.close(left.take(min(self.capacity, 1 << left.size.bit_length() - 1)))

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(schema)
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        self.rows, self.held = [], 0
        return out


def _packer(path: str, capacity: int, end_id: int):
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << 40)
        schema = None
        for batch in batches:
            schema = pa.schema([
                ("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()),
                ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for key, text in zip(batch.column(0).to_pylist(), text_bytes(batch, "text")):
                ids = encoder.encode(text) + end
                total = len(ids) // ID_BYTES
                sequences.add(_Piece(key, 0, total, ids, total))
                if len(sequences.rows) >= OUTPUT_ROWS or sequences.held >= OUTPUT_BYTES:
                    yield sequences.take(schema)
        if schema is not None:
            sequences.finish()
            yield sequences.take(schema)

    return pack


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", capacity: int = 2048,
                   end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: the document's id, ``start`` (ids of the document
    before the piece), ``length``, ``tokens`` (the ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, and where the piece lies:
    ``sequence_id`` and ``offset``.

    ``capacity`` must be a power of two. A document is its tokenizer ids and
    ``end_id``, so a null or empty text is one id. Repeated rows are packed
    once each. Sequence ids are unique but not dense."""
    if capacity & (capacity - 1) or capacity < 2:
        raise ValueError("capacity must be a power of two")
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, start bigint, length bigint, tokens binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    packed = source.mapInArrow(_packer(vocabulary_path(tokenizer_dir), capacity, end_id), schema)
    return packed.withColumnRenamed("id", id_column)
