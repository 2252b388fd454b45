"""From crawled documents to packed training sequences, stage by stage.

Each stage is a function (spark, docs, sf_dir) that returns a DataFrame; its
result is written as Parquet and read again as the next stage's ``docs``.
``sf_dir`` is the storage root with the ``documents`` and ``labels`` tables.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.llm import jobs, mixing, packing, pseudonyms, simhash, toxicity
from indicator_mart.session import shared_work_dir
from indicator_mart.sources.tables import read_table


def number_rows(docs: DataFrame) -> DataFrame:
    """``doc``, a whole row, and ``row``, a number of its own, written once so that every later read sees the same numbers.

    A doc_id may be NULL or repeated, so it cannot lead back to a row, and as part of ``doc`` no column of
    the documents clashes with those of an operator.
    """
    path = shared_work_dir(docs.sparkSession, "numbered-rows")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    return docs.where(toxicity.toxicity_score(docs, read_table(spark, sf_dir, "labels"), ~jobs.held_out()) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies, by SimHash over three-word shingles and 3 bits.

    It is the one with the smallest doc_id; one without a doc_id stays only where no other has any.
    """
    rows = number_rows(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.simhash_groups(rows.select(place.alias("place"), "doc.text"), shingle_words=3, distance=3, key="place")
    first = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    changed = docs.withColumn("text", pseudonyms.pseudonymised(spark, F.col("text"), jobs.pseudonym_key(spark))["text"])
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, each as often as the mix of sources takes it (up to twice, or not at all)."""
    rows = number_rows(docs)
    mix = mixing.mix_sources(rows, key="doc.doc_id", text="doc.text", source="doc.source", row="row").where("copies > 0")
    mixed = rows.join(mix.select("row", "copies"), "row")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of 2048."""
    return packing.pack_documents(docs, jobs.byte_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    folder = shared_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
