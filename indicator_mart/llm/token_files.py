"""Token files with random access: directly addressable codes.

The ids of a run of documents are split into byte-sized chunks.  Level 0
holds the low chunk of every id; a bitmap marks the ids that go on, and only
those have a chunk on the next level.  A rank directory counts the set bits
ahead of each block of a bitmap, so the place of an id's next chunk is one
lookup away and any token can be read without decoding its neighbours.

A file is a JSON header line followed by the raw arrays it names.  It holds
whole documents in key order, with their keys and first tokens.  Documents
without a key come first; the header counts them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.llm.texts import id_and_text, slices, text_or_empty
from indicator_mart.llm.tokens import encoder_for, read_tokenizer
from indicator_mart.session import ensure_importable, filesystem_for, shared_work_dir
from indicator_mart.sources.page_sink import write_file

_BLOCK = 64  # bytes of bitmap behind each entry of a rank directory


def encode_file(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, unnamed: int = 0) -> bytes:
    """The bytes of one file: ``starts`` has the first token of each document and then the number of tokens.

    The first ``unnamed`` documents have no key; what ``keys`` holds for them is not used.
    """
    parts: list[tuple[str, np.ndarray]] = [("keys", keys.astype("<i8")), ("starts", starts.astype("<i8"))]
    rest, level = ids.astype(np.uint32), 0
    while level == 0 or len(rest):
        parts.append((f"chunks{level}", rest.astype(np.uint8)))
        rest = rest >> 8
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        counts = np.bitwise_count(np.pad(bits, (0, -len(bits) % _BLOCK))).reshape(-1, _BLOCK).sum(1, dtype=np.int64)
        parts += [(f"more{level}", bits), (f"rank{level}", np.append(0, np.cumsum(counts)).astype("<i8"))]
        rest, level = rest[more], level + 1
    header = json.dumps({"levels": level, "unnamed": unnamed, "parts": [[n, a.dtype.str, len(a)] for n, a in parts]}).encode() + b"\n"
    return header + b"".join(a.tobytes() for _, a in parts)


class TokenFile:
    """Reads tokens of a file at any place."""

    def __init__(self, data: bytes):
        at = data.index(b"\n") + 1
        header = json.loads(data[:at])
        self.levels, self.unnamed = header["levels"], header.get("unnamed", 0)
        self.parts: dict[str, np.ndarray] = {}
        for name, kind, length in header["parts"]:
            self.parts[name] = np.frombuffer(data, dtype=kind, count=length, offset=at)
            at += self.parts[name].nbytes
        self.keys, self.starts = self.parts["keys"], self.parts["starts"]

    def _rank(self, level: int, place: int) -> int:
        """Ids before ``place`` on a level that go on to the next one."""
        bits, byte = self.parts[f"more{level}"], place >> 3
        block = byte // _BLOCK
        count = int(self.parts[f"rank{level}"][block]) + int(np.bitwise_count(bits[block * _BLOCK : byte]).sum())
        return count + ((int(bits[byte]) & ((1 << (place & 7)) - 1)).bit_count() if place & 7 else 0)

    def token(self, place: int) -> int:
        """One id, read alone."""
        value = 0
        for level in range(self.levels):
            value |= int(self.parts[f"chunks{level}"][place]) << (8 * level)
            if not self.parts[f"more{level}"][place >> 3] >> (place & 7) & 1:
                break
            place = self._rank(level, place)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        return self._tokens(0, start, end)

    def _tokens(self, level: int, start: int, end: int) -> np.ndarray:
        values = self.parts[f"chunks{level}"][start:end].astype("<u4")
        bits = np.unpackbits(self.parts[f"more{level}"][start >> 3 : (end + 7) >> 3], bitorder="little")
        more = np.flatnonzero(bits[start & 7 :][: end - start])
        if len(more):
            first = self._rank(level, start)
            values[more] |= self._tokens(level + 1, first, first + len(more)) << 8
        return values


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 2,
    file_tokens: int = 8_000_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the documents' ids in ascending key order and return the list of files.

    Columns: ``file``, ``tokens`` and ``first`` (tokens of all files before).
    A NULL or empty text holds its end token alone; an empty table writes no
    file.  Keys are whole numbers; documents with a NULL key come first, and those with the same key in an order that their texts give.  A task that runs again writes the same
    files under the same names.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    tokenizer = read_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(tokenizer.value), TaskContext.get().partitionId()
        filesystem, base = filesystem_for(folder)
        number, keys, parts, held = 0, [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(p) // 4 for p in parts], dtype=np.int64)
            name = f"tokens-{part:06d}-{number:06d}.dac"
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            known = np.array([k or 0 for k in keys], np.int64)
            write_file(filesystem, f"{base}/{name}", encode_file(ids, known, np.append(0, np.cumsum(lengths)), keys.count(None)))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [name], "tokens": [len(ids)]})

        for batch in batches:
            batch_keys, texts = batch.column("doc_id").to_pylist(), text_or_empty(batch)
            for a, b in slices(texts):
                for k, ids in zip(batch_keys[a:b], encoder.encode(texts[a:b]), strict=True):
                    keys.append(k)
                    parts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= file_tokens:
                        yield flush()
                        number, keys, parts, held = number + 1, [], [], 0
        if keys:
            yield flush()

    rows = id_and_text(docs, key, text).withColumn("place", F.xxhash64("text"))  # also spreads documents without a key over tasks
    ordered = rows.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place").drop("place")
    ordered.mapInArrow(write, "part bigint, number bigint, file string, tokens bigint").write.parquet(f"{folder}/list")
    files = spark.read.parquet(f"{folder}/list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("ahead") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    return files.join(parts, "part").select("file", "tokens", first.alias("first"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the listed files: doc_id, start over all files, n_tokens, ids (little-endian, 32 bits)."""
    ensure_importable(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_for(folder)
        for batch in batches:
            for name, first in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist(), strict=True):
                with filesystem.open_input_stream(f"{base}/{name}") as file:
                    tokens = TokenFile(file.read())
                for a in range(0, len(tokens.keys), 2000):
                    keys, starts = tokens.keys[a : a + 2000], tokens.starts[a : a + 2001]
                    ids = [tokens.tokens(s, e).tobytes() for s, e in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=np.arange(a, a + len(keys)) < tokens.unnamed), pa.array(starts[:-1] + first), pa.array(np.diff(starts)), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    # A stated number of partitions: by size alone, Spark would join the short list of files into one task.
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("file", "first").repartition(partitions)
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def new_folder(docs: DataFrame) -> str:
    """A new folder for token files in the storage that all executors share."""
    return shared_work_dir(docs.sparkSession, "token-files")
