"""Finding credentials in every version of a corpus, each content once.

A ledger in shared storage remembers which contents were scanned by which
versions of which rules.  Contents are addressed by their SHA-256 digest, so
copies and unchanged versions cost nothing: a scan reads only the texts whose
content some current rule has not seen, records what it finds, and joins the
findings back to every row with that content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.texts import text_or_empty
from indicator_mart.session import ensure_importable, reliable_checkpoint

_SPANS = "array<struct<rule:string, start:bigint, end:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, what a match must fulfil, and words of which a text needs one."""

    kind: str
    version: int
    pattern: str
    flags: int = 0
    group: int = 0
    at_least: int = 1
    hints: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def finder(self) -> Callable[[str, str], Iterator[tuple[int, int]]]:
        search = re.compile(self.pattern, self.flags).finditer

        def find(text: str, lower: str) -> Iterator[tuple[int, int]]:
            if not self.hints or any(h in lower for h in self.hints):
                for m in search(text):
                    if m.end(self.group) - m.start(self.group) >= self.at_least:
                        yield m.span()

        return find


RULES = (
    Rule(
        "assign", 1,
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII, 2, 6, ("passw", "secret", "token", "api"),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 0, 20, ("akia",)),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, 1, ("private key-----",)),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", 0, 0, 1, ("eyj",)),
)


def scan_versions(
    docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, blob (SHA-256 of its text) and spans (rule kind, start, end in code points).

    ``ledger`` is a folder that later scans are given again.  Spans come by
    start, then in the order of the rules.  NULL reads as the empty text;
    rows with the same key must hold the same text to be scanned once, and
    otherwise each content is scanned; rows with a NULL key are scanned like
    others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    texts = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256))
    blobs = reliable_checkpoint(texts.select("doc_id", blob.alias("blob")))
    names = [r.name for r in rules]
    wanted = F.array(*map(F.lit, names))
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("reader"))
    seen = _entries(spark, ledger)
    if seen is not None:
        done = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        todo = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
        unseen = unseen.join(done, "blob", "left").select("blob", "reader", todo.alias("rules")).where(F.size("rules") > 0)
    else:
        unseen = unseen.withColumn("rules", wanted)
    reading = texts.join(unseen, F.col("doc_id") == F.col("reader")).where(blob == F.col("blob")).select("blob", "rules", "text")
    # Contents that no row with a key has: copies collapse before they are shuffled.
    unnamed = texts.where("doc_id IS NULL").groupBy(blob.alias("content")).agg(F.first("text").alias("text"))
    unnamed = unnamed.join(unseen.where("reader IS NULL"), F.col("content") == F.col("blob"))
    reading = reading.unionByName(unnamed.select("blob", "rules", "text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = {r.name: r.finder() for r in rules}
        for batch in batches:
            found = []
            for body, todo in zip(text_or_empty(batch), batch.column("rules").to_pylist(), strict=True):
                lower = body.lower()
                found.append([{"rule": n, "start": s, "end": e} for n in todo for s, e in finders[n](body, lower)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"), pa.array(found, _ARROW_SPANS)], ["blob", "rules", "found"]
            )

    reading.mapInArrow(scan, f"blob binary, rules array<string>, found {_SPANS}").write.mode("append").parquet(ledger)

    found = (
        _entries(spark, ledger)
        .where(F.size("found") > 0)
        .select("blob", F.explode("found").alias("f"))
        .where(F.col("f.rule").isin(names))
        .distinct()
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("f.start", F.array_position(wanted, F.col("f.rule")).alias("place"), "f.end"))).alias("found"))
    )
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    span = lambda f: F.struct(F.element_at(kinds, f["place"].cast("int")).alias("kind"), f["start"].alias("start"), f["end"].alias("end"))
    nothing = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return blobs.join(found, "blob", "left").select("doc_id", "blob", F.coalesce(F.transform("found", span), nothing).alias("spans"))


def _entries(spark, ledger: str) -> DataFrame | None:
    """The ledger's rows, or None where nothing was written yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return spark.read.parquet(ledger) if exists else None
