"""Removing long passages that stand elsewhere in a corpus, with suffix arrays.

A corpus grows in batches.  Each batch gets a suffix array, which is scanned
together with the arrays of earlier batches for beginnings that occur twice;
arrays of equal size are then merged, so there are never more than a few and
each entry is rewritten a logarithmic number of times.

The arrays are sparse.  Of the suffixes in any stretch as long as the shortest
passage that counts, the one whose beginning has the least hash is an entry.
Equal passages choose the same entry at the same place, so no match is missed,
and there is about one entry for each hundred bytes.

An entry is two numbers: the beginning of its suffix (in text order by the
first bytes) and a hash of everything around it.  Where the surroundings occur
twice, every passage in them does.  Where only the beginning does, the different
surroundings are read once more and compared passage by passage.  Each file of an
array is in order; the files of a new batch follow its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.texts import id_and_text, text_or_empty
from indicator_mart.session import ensure_importable, reliable_checkpoint, shared_work_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio, a common hash multiplier
_ENTRY = "beginning bigint, around bigint, doc_id bigint, place bigint, room int"


def chosen_suffixes(text: bytes, passage: int) -> list[int]:
    """Places of the suffixes with the least hash (the first of equal ones) among those of each passage."""
    last = len(text) - passage // 2 + 1  # a beginning is half a passage long
    span = passage - passage // 2 + 1
    if len(text) < passage:
        return []
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text + bytes(8), np.uint8), 8)[:last]
    hashed = np.ascontiguousarray(eight).view("<u8")[:, 0] * _MIX
    hashed = (hashed ^ (hashed >> np.uint64(29))) * _MIX
    place = int(hashed[:span].argmin())
    places, end = [place], span
    while end < last:
        smaller = hashed[end : place + span] < hashed[place]
        at = int(smaller.argmax()) if len(smaller) else 0
        if len(smaller) and smaller[at]:
            place = end + at
            end = place + 1
        elif place + span < last:
            end = place + 1 + span
            place += 1 + int(hashed[place + 1 : end].argmin())
        else:
            break
        places.append(place)
    return places


def suffix_entries(docs: DataFrame, passage: int) -> DataFrame:
    """The entries of all texts.  ``room`` holds how far the surroundings reach before and after the place."""
    half = passage // 2
    digest = xxhash.xxh3_64_intdigest

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("doc_id").to_pylist(), text_or_empty(batch), strict=True):
                body = text.encode()
                for p in chosen_suffixes(body, passage):
                    before, after = min(p, passage - half), min(len(body) - p, passage)
                    first = int.from_bytes(body[p : p + 4], "big") << 32 | digest(body[p : p + half]) & 0xFFFFFFFF
                    rows.append((first, digest(body[p - before : p + after], before), key, p, before << 16 | after))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            first, around, keys, places, room = columns
            signed = lambda x: pa.array(np.array(x, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [signed(first), signed(around), pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array(room, pa.int32())],
                ["beginning", "around", "doc_id", "place", "room"],
            )

    return docs.mapInArrow(entries, _ENTRY)


class SuffixArrays:
    """Suffix arrays of growing size in a shared folder, and the beginnings that occur in them twice."""

    def __init__(self, spark, folder: str, passage: int = 400):
        self.spark, self.folder, self.passage = spark, folder, passage
        self.levels: list[tuple[int, str]] = []  # batches held, path
        self.twice: list[str] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/{self.written:05d}"
        rows.write.parquet(path)
        return path

    def _store(self, entries: DataFrame, batches: int) -> None:
        self.levels.append((batches, self._write(entries.sortWithinPartitions("beginning", "around"))))

    def add(self, docs: DataFrame) -> None:
        """Index a batch and scan it against what is there."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, one), (_, other) = self.levels.pop(), self.levels.pop()
            # By all columns: a beginning that a third of all entries share is spread over many tasks.
            self._store(self.spark.read.parquet(one, other).repartitionByRange("beginning", "around", "doc_id", "place"), 2 * n)
        earlier = [path for _, path in self.levels]
        self._store(suffix_entries(docs, self.passage), 1)
        seen = self.spark.read.parquet(self.levels[-1][1]).select("beginning", F.lit(1).alias("new"))
        if earlier:
            seen = seen.unionByName(self.spark.read.parquet(*earlier).select("beginning", F.lit(0).alias("new")))
        counts = seen.groupBy("beginning").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new"))
        self.twice.append(self._write(counts.where("n > 1 and new = 1").select("beginning")))

    def candidates(self) -> DataFrame:
        """All entries whose beginning occurs twice."""
        twice = self.spark.read.parquet(*self.twice)
        return self.spark.read.parquet(*(path for _, path in self.levels)).join(twice, "beginning", "left_semi")


def _reach(texts: np.ndarray, before: np.ndarray, after: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """For surroundings in rows, aligned at their entries: where each row's first and last passage start that another row shares.

    Rows without one get a first start after the last.  A few columns are hashed
    at a time, so the memory needed is little more than the rows themselves.
    """
    rows, ahead = len(texts), texts.shape[1] - passage - 1
    weights = np.cumprod(np.full(texts.shape[1], _MIX))
    valued = lambda a, b: (texts[:, a:b].astype(np.uint64) + np.uint64(1)) * weights[a:b]
    width = max(1, 4_000_000 // rows)
    current = np.zeros(rows, np.uint64)
    for a in range(0, passage, width):
        current += valued(a, min(a + width, passage)).sum(1)
    first, last = np.full(rows, ahead + 1), np.full(rows, -1)
    for a in range(0, ahead + 1, width):
        b = min(a + width, ahead + 1)
        steps = valued(a + passage, b + passage) - valued(a, b)
        ends = current[:, None] + np.cumsum(steps, axis=1)
        hashes, current = ends - steps, ends[:, -1]
        starts = np.arange(a, b)
        there = (starts >= ahead - before[:, None]) & (starts + passage <= ahead + after[:, None])
        order = np.lexsort((hashes, ~there), axis=0)
        sorted_hashes, sorted_there = np.take_along_axis(hashes, order, 0), np.take_along_axis(there, order, 0)
        same = (sorted_hashes[1:] == sorted_hashes[:-1]) & sorted_there[1:]
        twice = np.zeros(hashes.shape, bool)
        np.put_along_axis(twice, order, np.pad(same, ((1, 0), (0, 0))) | np.pad(same, ((0, 1), (0, 0))), 0)
        some = twice.any(1)
        first = np.where(some, np.minimum(first, a + twice.argmax(1)), first)
        last = np.where(some, b - 1 - twice[:, ::-1].argmax(1), last)
    return first, last


def _compared(surroundings: DataFrame, passage: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of passages that occur in different surroundings of one beginning."""
    ahead = passage - passage // 2

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def spans() -> pa.RecordBatch:
            found = []
            if len(held) > 1:
                texts = np.zeros((len(held), ahead + passage + 1), np.uint8)
                before = np.array([r["room"] >> 16 for r in held])
                after = np.array([r["room"] & 0xFFFF for r in held])
                for i, r in enumerate(held):
                    texts[i, ahead - before[i] : ahead + after[i]] = np.frombuffer(r["bytes"], np.uint8)
                # Passages around one beginning all overlap there, so they cover one stretch.
                for r, a, b in zip(held, *(x.tolist() for x in _reach(texts, before, after, passage)), strict=True):
                    if a <= b:
                        found.append((r["doc_id"], r["place"] - ahead + a, r["place"] - ahead + b + passage))
            columns = list(zip(*found, strict=True)) or [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["beginning"] != row["beginning"]:
                    yield spans()
                    held = []
                held.append(row)
        yield spans()

    ordered = surroundings.repartition("beginning").sortWithinPartitions("beginning")
    return ordered.mapInArrow(compare, "doc_id bigint, start bigint, end bigint")


def _counted(surroundings: DataFrame, passage: int) -> DataFrame:
    """What ``_compared`` finds, for beginnings with more surroundings than a task should hold: passages are counted by hash."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in range(0, batch.num_rows, 500):
                rows = []
                for r in batch.slice(some, 500).to_pylist():
                    begin = r["place"] - (r["room"] >> 16)
                    for i in range(len(r["bytes"]) - passage + 1):
                        digest = xxhash.xxh3_64_intdigest(r["bytes"][i : i + passage])
                        rows.append((r["beginning"], digest - (1 << 63), r["doc_id"], r["place"], begin + i))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["beginning", "digest", "doc_id", "place", "start"])

    each = surroundings.mapInArrow(passages, "beginning bigint, digest bigint, doc_id bigint, place bigint, start bigint")
    each = reliable_checkpoint(each)
    twice = each.groupBy("beginning", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = each.join(twice, ["beginning", "digest"], "left_semi").groupBy("doc_id", "place")
    return found.agg(F.min("start").alias("start"), (F.max("start") + passage).alias("end")).drop("place")


def _surroundings(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """The entries with the bytes around them, read from the texts."""
    wanted = entries.groupBy("doc_id").agg(F.collect_list(F.struct("beginning", "place", "room")).alias("entries"))
    texts = docs.select(F.col("doc_id").alias("of"), F.encode("text", "UTF-8").alias("body"))
    each = texts.join(wanted, F.col("of") == F.col("doc_id")).select("doc_id", "body", F.explode("entries").alias("e"))
    before, after = F.shiftright("e.room", 16), F.col("e.room").bitwiseAND(0xFFFF)
    around = F.substring("body", F.col("e.place") - before + 1, before + after)
    return each.select("e.beginning", "doc_id", "e.place", "e.room", around.alias("bytes"))


def repeated_spans(arrays: SuffixArrays, docs: DataFrame, task_rows: int = 100_000) -> DataFrame:
    """Stretches covered by passages that start anywhere else as well: doc_id, start, end (bytes, may overlap).

    Up to ``task_rows`` different surroundings of one beginning are compared in
    a task; the passages of more are counted across tasks, with the same result.
    """
    passage = arrays.passage
    found = reliable_checkpoint(arrays.candidates())
    kinds = found.groupBy("beginning", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place", "room")).alias("one")
    )
    kinds = reliable_checkpoint(kinds)
    before, after = F.shiftright("room", 16), F.col("room").bitwiseAND(0xFFFF)
    whole = found.join(kinds.where("n > 1").select("beginning", "around"), ["beginning", "around"], "left_semi")
    whole = whole.where(before + after >= passage).select("doc_id", (F.col("place") - before).alias("start"), (F.col("place") + after).alias("end"))
    several = kinds.groupBy("beginning").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    of = lambda beginnings: _surroundings(kinds.join(beginnings, "beginning", "left_semi").select("beginning", "one.*"), docs)
    spans = whole.unionByName(_compared(of(several.where(F.col("kinds") <= task_rows)), passage))
    many = several.where(F.col("kinds") > task_rows)
    return spans if many.isEmpty() else spans.unionByName(_counted(of(many), passage))


def _numbered(rows: DataFrame) -> DataFrame:
    """``key``, ``text`` and a ``doc_id`` of each row's own: the key itself where no row lacks or shares it."""
    rows = rows.select(F.col("doc_id").cast("bigint").alias("key"), "text")
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR key IS NULL")
    if shared.isEmpty():
        return rows.withColumn("doc_id", F.col("key"))
    path = shared_work_dir(rows.sparkSession, "numbered-rows")  # written once, so that every read sees the same numbers
    rows.withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def without_repeats(
    docs: DataFrame, passage: int = 400, batches: int = 4, key: str = "doc_id", text: str = "text", task_rows: int = 100_000
) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (start, end of what goes) and kept (the bytes that stay).

    A byte goes if a passage of ``passage`` bytes that covers it starts
    anywhere else too, in the same document or another.  NULL reads as the
    empty text; keys are whole numbers, and rows without a key or with the same one are documents of their own;
    an empty table gives no rows.  ``batches`` is how many parts the corpus is indexed in, and
    ``task_rows`` how many stretches around one beginning a task compares at most.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    rows = _numbered(id_and_text(docs, key, text))
    arrays = SuffixArrays(spark, shared_work_dir(spark, "suffix-arrays"), passage)
    for batch in range(batches):
        arrays.add(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    spans = repeated_spans(arrays, rows, task_rows).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for body, found in zip(text_or_empty(batch), batch.column("found").to_pylist(), strict=True):
                body, runs, parts, at = body.encode(), [], [], 0
                for span in found or ():
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(span)
                for run in runs:
                    parts.append(body[at : run["start"]])
                    at = run["end"]
                sizes.append(len(body))
                gone.append(runs)
                kept.append(b"".join([*parts, body[at:]]))
            spans = pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
            )

    joined = rows.join(spans.withColumnRenamed("doc_id", "of"), F.col("doc_id") == F.col("of"), "left").select(F.col("key").alias("doc_id"), "text", "found")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
