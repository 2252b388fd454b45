"""Packing documents into training sequences by the sum-of-squares rule.

A document is encoded, closed with an end token and cut into full windows;
what is left, shorter than a window, is placed online.  The packer keeps a
level array: how many open windows are filled to each length.  It puts a
remainder where the sum of the squared counts grows least, which keeps the
open windows spread over many levels, so that some window nearly always fits
exactly.

Every task packs the documents of its own partition, with no shuffle, and
holds at most ``max_open`` open windows.  When there are more, and at the end
of the partition, the open windows are emptied and their pieces dealt into full
windows with cuts; the last tokens form windows whose lengths are powers of
two, which training code takes without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from indicator_mart.llm.texts import id_and_text, slices, text_or_empty
from indicator_mart.llm.tokens import encoder_for, read_tokenizer
from indicator_mart.session import ensure_importable

Piece = tuple[int, int, bytes, int]  # document key, first token, ids, tokens in the document
Placed = tuple[int, int, bytes, int, int, int]  # the same, then sequence and offset

_ID = 4  # bytes of one token id
_FIELDS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class SumOfSquaresPacker:
    """Places pieces into windows of ``capacity`` tokens; windows come out when they are full."""

    def __init__(self, capacity: int, first_sequence: int = 0, max_open: int = 4096):
        self.capacity, self.max_open = capacity, max_open
        self.next_sequence = first_sequence
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity + 1)]

    def _close(self, pieces: list[Piece]) -> Iterator[Placed]:
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, ids, total, self.next_sequence, offset
            offset += len(ids) // _ID
        self.next_sequence += 1

    def level_for(self, length: int) -> int:
        """The fill level whose use makes the sum of squared counts smallest; 0 opens a new window."""
        here = self.levels[1 : self.capacity - length + 1]
        there = self.levels[length + 1 :]
        growth = 2 * (there - here) + 2
        growth[-1:] -= 1  # a full window leaves the array and adds no square
        growth[here == 0] = np.iinfo(np.int64).max
        best = int(growth.argmin()) if len(growth) else -1
        return best + 1 if best >= 0 and growth[best] <= 2 * self.levels[length] + 1 else 0

    def add(self, key: int, ids: bytes) -> Iterator[Placed]:
        total = len(ids) // _ID
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._close([(key, start, ids[start * _ID : (start + self.capacity) * _ID], total)])
        if length := total - whole:
            level = self.level_for(length)
            window = self.open[level].pop() if level else []
            self.levels[level] -= bool(level)
            window.append((key, whole, ids[whole * _ID :], total))
            if level + length == self.capacity:
                yield from self._close(window)
            else:
                self.open[level + length].append(window)
                self.levels[level + length] += 1
                if self.levels.sum() > self.max_open:
                    yield from self.empty_open(last=False)

    def empty_open(self, last: bool = True) -> Iterator[Placed]:
        """Deal the pieces of all open windows into full ones; at the last, into powers of two as well."""
        pieces = [p for level in reversed(self.open) for window in level for p in window][::-1]
        self.open = [[] for _ in range(self.capacity + 1)]
        self.levels[:] = 0
        left = sum(len(p[2]) for p in pieces) // _ID
        while left >= self.capacity or (last and left):
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                key, start, ids, total = pieces.pop()
                if (length := len(ids) // _ID) > room:
                    pieces.append((key, start + room, ids[room * _ID :], total))
                    ids, length = ids[: room * _ID], room
                window.append((key, start, ids, total))
                room -= length
            yield from self._close(window)
        if pieces:
            self.open[left].append(pieces[::-1])
            self.levels[left] = 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: key, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    Every token is in exactly one piece.  A NULL or empty text is one piece
    that holds the end token.  Rows with the same key are packed each for
    itself.  An empty table gives no rows.  Columns other than key and text
    are ignored.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    tokenizer = read_tokenizer(spark, tokenizer_path)
    rows = id_and_text(docs, key, text)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_FIELDS}"
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer.value)
        packer = SumOfSquaresPacker(capacity, TaskContext.get().partitionId() << 33)
        key_type = None
        for batch in batches:
            key_type = batch.schema.field("doc_id").type
            keys, texts = batch.column("doc_id").to_pylist(), text_or_empty(batch)
            for a, b in slices(texts):
                encoded = encoder.encode(texts[a:b])
                yield _batch([p for k, ids in zip(keys[a:b], encoded, strict=True) for p in packer.add(k, ids + end)], key_type)
        if key_type is not None:
            yield _batch(list(packer.empty_open()), key_type)

    return rows.mapInArrow(pack, schema)


def _batch(placed: list[Placed], key_type: pa.DataType) -> pa.RecordBatch:
    keys, starts, ids, totals, sequences, offsets = zip(*placed, strict=True) if placed else ((),) * 6
    whole = pa.int64()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys, key_type),
            pa.array(starts, whole),
            pa.array([len(i) // _ID for i in ids], whole),
            pa.array(ids, pa.binary()),
            pa.array(totals, whole),
            pa.array(sequences, whole),
            pa.array(offsets, whole),
        ],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
