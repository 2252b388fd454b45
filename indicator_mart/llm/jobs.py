"""Ready-made jobs over a storage root with ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.llm import (
    ball_tree,
    cross_polytope,
    mixing,
    packing,
    periodic_runs,
    pseudonyms,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from indicator_mart.session import shared_work_dir
from indicator_mart.sources.tables import read_table


def byte_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document when every 400-byte passage that occurs twice is removed: counts and a digest."""
    cut = repeats.without_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), byte_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of 150% of the corpus, with sources weighing 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def held_out() -> Column:
    """Documents whose labels nothing may be learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being toxic, learned from two thirds of the labels."""
    scores = toxicity.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out())
    predicted = (F.col("score") >= 0.7).cast("int")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms, from the session's setting ``spark.indicator_mart.pseudonymKey``.

    Without one, a new secret is drawn: pseudonyms then agree within a run only.
    """
    return spark.conf.get("spark.indicator_mart.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms, and how many of each kind it had."""
    docs = read_table(spark, root, "documents")
    changed = docs.select("doc_id", pseudonyms.pseudonymised(spark, F.col("text"), pseudonym_key(spark)).alias("new"))
    count = lambda kind: F.size(F.filter("new.kinds", lambda k: k == kind))
    counts = [count(kind).alias(f"n_{kind}") for kind in pseudonyms.KINDS]
    return changed.select("doc_id", "new.text", *counts)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its group."""
    return simhash.simhash_groups(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the basic kinds, and all spans as text."""
    found = secret_scan.scan_versions(read_table(spark, root, "documents"), shared_work_dir(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in basic),
        F.sha2(as_text(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to random-access files, read them back, and report each document's place and checksum."""
    docs = read_table(spark, root, "documents")
    folder = token_files.new_folder(docs)
    files = token_files.write_token_files(docs, byte_tokenizer(), folder)
    return token_files.read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings of largest inner product with every twentieth one."""
    return ball_tree.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 embeddings nearest to every hundredth one, found by hashing."""
    return cross_polytope.nearest_by_hash(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight equal shards, by its doc_id alone, and its shard if there were nine."""
    placed = sharding.place_records(read_table(spark, root, "documents"), [1] * 8, [1] * 9)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest, and digests of all of them and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    as_text = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(as_text, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
