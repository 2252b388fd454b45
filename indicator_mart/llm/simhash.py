"""Near-duplicate texts by SimHash fingerprints and an index of byte positions.

A 64-bit fingerprint has eight bytes.  Two fingerprints that differ in at most
d bits differ in at most d bytes, so they share at least 8 - d bytes at the
same positions.  The index files every different fingerprint under each set
of 8 - d positions with their bytes; texts that meet there have reached the
guaranteed count, and their bit distance is then verified.

Copies share a fingerprint and enter the index once.  An index entry holds at
most 2^(8d) fingerprints of 8 bytes (128 MB at d = 3), whatever the corpus,
and gives back links that connect what is near, not every near pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.components import connected_components
from indicator_mart.llm.texts import id_and_text, text_or_empty
from indicator_mart.session import ensure_importable, reliable_checkpoint

_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[: n - 1]).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, stops, strict=True)], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    ensure_importable(docs.sparkSession)
    rows = id_and_text(docs, key, text)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in text_or_empty(batch)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits bigint")


def _changes(kept: int, distance: int) -> np.ndarray:
    """Every change of up to ``distance`` bits outside the mask ``kept``."""
    free = [1 << bit for bit in range(64) if not kept >> bit & 1]
    some = [sum(bits) for n in range(1, distance + 1) for bits in combinations(free, n)]
    return np.array(some, np.uint64).view(np.int64)


def _looked_up(entry: np.ndarray, changes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All links between the fingerprints of a large index entry: each possible neighbour is looked up."""
    entry = np.sort(entry)
    for change in changes:
        other = entry ^ change
        place = np.minimum(np.searchsorted(entry, other), len(entry) - 1)
        there = (entry[place] == other) & (entry < other)
        if there.any():
            yield entry[there], other[there]


def _near_links(entry: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the fingerprints of one index entry wherever a chain of near ones does."""
    rest = entry
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), one), found
                queue.extend(found)


def near_links(bits: DataFrame, distance: int = 3, large_entry: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints of the column ``bits`` at most ``distance`` bits apart.

    Not all near pairs, but enough to connect every two that are connected.
    Fingerprints of an index entry are compared with each other, or looked up where more than ``large_entry``
    stand there, so that the work never grows with the square of an entry.
    """
    ensure_importable(bits.sparkSession)
    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = bits.select("bits", F.posexplode(F.array(*map(F.lit, signed))).alias("positions", "mask")).select(
        "positions", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits"
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, rows.shape[1])
            many = ends - starts > 1
            found = []
            for s, e in zip(starts[many].tolist(), ends[many].tolist(), strict=True):
                large = e - s > large_entry
                found += _looked_up(rows[2, s:e], _changes(masks[rows[0, s]], distance)) if large else _near_links(rows[2, s:e], distance)
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0))
            cut = last[-1] + 1 if len(last) else 0
            if waiting and (cut or (waiting[-1][:2, -1] != rows[:2, 0]).any()):
                held, waiting = np.concatenate([*waiting, rows[:, :cut]], 1), []
                yield from links(held)
            elif cut:
                yield from links(rows[:, :cut])
            waiting.append(rows[:, cut:])
        if waiting:
            yield from links(np.concatenate(waiting, 1))

    ordered = entries.repartition("positions", "shared").sortWithinPartitions("positions", "shared")
    return ordered.mapInArrow(linked, "a bigint, b bigint")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest key of its group).

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    text of fewer words than a shingle is one shingle.  NULL, empty and blank
    texts have fingerprint zero and group together.  Rows with the same key
    are hashed each for itself.  An empty table gives no rows.
    """
    hashed = reliable_checkpoint(fingerprints(docs, shingle_words, key, text))
    different = hashed.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(different, distance))
    grouped = different.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    grouped = reliable_checkpoint(grouped)
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least, "root").select(F.col("bits").alias("of"), "component_id")
    return hashed.join(groups, F.col("bits") == F.col("of")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
