"""Periodic runs, the manifest tree and sharding against plain versions, with odd rows."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicator_mart.llm import jobs, manifest_tree, periodic_runs, sharding
from indicator_mart.session import shared_work_dir


_CRC = zlib.crc32("é".encode())


def _runs(words, min_length):
    """Every maximal stretch of each period, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(min_length, 2 * period):
                found.setdefault((i, end + period), period)
            i = max(end, i + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_of_growing_sequences_match_a_search_of_all_periods():
    pick = random.Random(4)
    for _ in range(400):
        letters = pick.choice([1, 2, 3, 5])
        words = [pick.randrange(letters) for _ in range(pick.randint(0, 90))]
        if len(words) > 5:
            start, period = pick.randrange(len(words)), pick.randint(1, len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        min_length, values = pick.choice([2, 7, 12, 20]), np.array(words, np.uint64)
        whole, grown, at = periodic_runs.RunCatcher(min_length), periodic_runs.RunCatcher(min_length), 0
        whole.append(values)
        while at < len(words):
            known = {(start, period) for start, _, period in grown.runs()}
            step = pick.choice([1, 1, 2, 7, 30])
            new = grown.append(values[at : at + step])
            at += step
            assert grown.runs() == _runs(words[:at], min_length)
            assert set(new) == {(start, period) for start, _, period in grown.runs()} - known
        assert whole.runs() == _runs(words, min_length)


def test_long_runs_are_found_whole():
    pattern = np.random.default_rng(2).integers(0, 2**60, 5_000).astype(np.uint64)
    text = np.concatenate((pattern[:77] + np.uint64(1), np.tile(pattern, 4)[:17_000], pattern[:50] + np.uint64(1)))
    catcher = periodic_runs.RunCatcher()
    assert catcher.append(text) == [(77, 5_000)] and catcher.runs() == [(77, 17_000, 5_000)]


def test_documents_keep_the_first_period_of_each_run(spark):
    # Made-up texts; the extra columns are named like the operator's own.
    texts = [None, "", " \n", "a b " * 9 + "c", "x\x0bé\tx é " * 6, "one two three", "a b " * 9 + "c"]
    docs = spark.createDataFrame([(i // 2 or None, t, 1, 2) for i, t in enumerate(texts)], "doc_id int, text string, runs int, n_words int")
    rows = sorted((tuple(r) for r in periodic_runs.collapse_runs(docs).collect()), key=str)
    want = [(None, 0, [], ""), (None, 0, [], ""), (1, 0, [], ""), (1, 19, [(0, 18, 2)], "a b c"), (2, 24, [(0, 24, 2)], "x é"), (2, 3, [], "one two three"), (3, 19, [(0, 18, 2)], "a b c")]
    assert rows == sorted(want, key=str)
    digests = {r.doc_id: r for r in jobs.run_digests(docs.where("doc_id = 3 OR doc_id IS NULL")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(digests[3]) == (3, 1, 0, 18, 2, 9000, sha("0,18,2\n"), sha("a b c"))
    assert tuple(digests[None]) == (None, 0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _rise(levels, place, digest):
    """The siblings of a node up to the top, and the top with ``digest`` in its place."""
    siblings = []
    for nodes in levels[:-1]:
        run = nodes[place // 8 * 8 :][:8]
        at = place % 8
        siblings += run[:at] + run[at + 1 :]
        digest, place = _hash(*run[:at], digest, *run[at + 1 :]), place // 8
    return siblings, digest


def test_records_are_verified_against_the_root(spark):
    # Trees of one, eight, nine and more nodes than one task hashes; one has no name.
    sizes = {None: 9, "": 8, "Z": 4099, "a": 1, "é": 4096}
    rows = [(i, lang, None if i % 7 == 0 else f"Text {i}") for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "id int, lang string, text string").withColumn("place", F.lit(1)).repartition(5)
    got = manifest_tree.verify_records(docs, {"text": F.when(F.col("id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}, ["id", "lang", "text"], key="id")
    got = {(r.subroot, r.doc_id): r for r in got.collect()}
    coded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, lang, text: _hash(coded(i), coded(lang), coded(text))
    trees = {lang: _climb([leaf(*r) for r in rows if r[1] == lang]) for lang in sizes}
    top = _climb([t[-1][0] for t in trees.values()])
    assert len(got) == len(rows)
    for i, lang, text in rows:
        row, tree = got[trees[lang][-1][0], i], trees[lang]
        received = leaf(i, lang, text.lower() if text and i % 3 == 0 else text)
        inner, folded = _rise(tree, i, received)
        outer, folded = _rise(top, list(sizes).index(lang), folded)
        assert tuple(row) == (i, tree[0][i], tree[-1][0], top[-1][0], _hash(*inner, *outer), folded, received == tree[0][i])


def test_tree_takes_repeated_keys_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (1, "b"), (1, "a"), (1, "a")], "doc_id int, lang string")
    got = manifest_tree.verify_records(docs, {}, ["doc_id"]).collect()
    assert len(got) == 5 and all(r.verified for r in got)
    assert {r.root for r in got} == {r.root for r in manifest_tree.verify_records(docs.repartition(3), {}, ["doc_id"]).collect()}
    assert manifest_tree.verify_records(docs.limit(0), {}, ["doc_id"]).count() == 0


def test_shards_follow_their_weights_and_few_records_move(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"), F.lit("").alias("shard"))
    rows = sharding.place_records(docs, [1, 2, 5], [1, 2, 5, 2]).collect()
    for shard, share in enumerate([1 / 8, 2 / 8, 5 / 8]):
        slots = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in slots] == list(range(len(slots))) and slots == sorted(slots, key=lambda s: s[1])
        assert len(slots) == pytest.approx(20_000 * share, rel=0.05)
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {3}
    assert sum(r.grown_shard == 3 for r in rows) == pytest.approx(4_000, rel=0.05)
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), [1, 0])


def test_shards_take_odd_rows_and_are_written_whole(spark):
    docs = spark.createDataFrame([(None, None), (None, "é"), (5, ""), (5, "é"), (5, "é")], "doc_id int, text string").repartition(3)
    rows = sharding.place_records(docs, [1] * 8, [1] * 9).collect()
    assert sorted((r["size"], r.text_crc32) for r in rows) == [(1, 0), (1, 0), (3, _CRC), (3, _CRC), (3, _CRC)]
    assert len({(r.doc_id, r.shard) for r in rows}) == 2 and len({(r.shard, r.slot) for r in rows}) == 5
    assert sharding.place_records(docs.limit(0), [1], [1]).count() == 0
    folder = shared_work_dir(spark, "shards") + "/records"
    sharding.write_shards(docs, folder, [1] * 8)
    stored = spark.read.parquet(folder)
    assert {(r.doc_id, r.shard) for r in stored.collect()} == {(r.doc_id, r.shard) for r in rows} and stored.count() == 5
