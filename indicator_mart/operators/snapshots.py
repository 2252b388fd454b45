"""Snapshot bookkeeping: which extracts are complete, newest, stopped or revised.

A snapshot is one extract of one dataset: pages of records landed under a UTC
stamp, plus a manifest written last as the commit marker.  These operators
work on three tables:

* landed records: one row per record of a page, with ``dataset_id``,
  ``snapshot_id``, ``page_name`` and ``record_no`` (a retried load may land a
  page twice, as identical rows);
* manifests: ``dataset_id``, ``extract_timestamp``, ``total_records``,
  ``pages``, one row per completed snapshot;
* the dataset registry: ``dataset_id`` and its ``target_table``.

Everything is an aggregation or a join on the snapshot keys; the per-snapshot
tables are small, so Spark may broadcast them when their measured size allows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.config import NATURAL_KEY, PROVENANCE, RECORD_FIELDS
from indicator_mart.session import reliable_checkpoint

SNAPSHOT = ("dataset_id", "snapshot_id")

ROWS_PER_TASK = 125_000  # landed records that one task may hold, about 250 MB
ROWS_WORTH_A_TASK = 10_000  # fewer are not spread further


def manifest_candidates(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """Manifests a load may use: a timestamp, and a dataset in the registry."""
    registered = registry.select("dataset_id", "target_table")
    return manifests.where(F.col("extract_timestamp").isNotNull()).join(registered, "dataset_id", "inner")


def latest_snapshots(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """Each registered dataset's newest manifest-backed snapshot.

    Snapshot stamps sort as text in time order, so the newest is the greatest.
    A newer extract that never wrote its manifest is not a candidate.
    Columns: dataset_id, extract_timestamp, total_records, pages, stage_path,
    target_table.
    """
    cands = manifest_candidates(manifests, registry)
    chosen = cands.groupBy("dataset_id").agg(
        F.max_by(
            F.struct("extract_timestamp", "total_records", "pages", "target_table"),
            F.col("extract_timestamp"),
        ).alias("m")
    )
    return chosen.select(
        "dataset_id",
        F.col("m.extract_timestamp").alias("extract_timestamp"),
        F.col("m.total_records").alias("total_records"),
        F.col("m.pages").alias("pages"),
        F.concat_ws("/", "dataset_id", F.col("m.extract_timestamp")).alias("stage_path"),
        F.col("m.target_table").alias("target_table"),
    )


def deal_landed(records: DataFrame, rows: int) -> DataFrame:
    """``records``, about ``rows`` of them, dealt by provenance to as many tasks as their number asks for.

    Landed text shrinks so well in files and shuffles that tasks sized by bytes
    would hold millions of records.
    """
    spread = min(records.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_WORTH_A_TASK))
    return records.repartition(max(1, spread, math.ceil(rows / ROWS_PER_TASK)), *PROVENANCE)


def dedupe_landed(records: DataFrame, fields: Sequence[str] = RECORD_FIELDS, rows: int | None = None) -> DataFrame:
    """Provenance keys and record fields, each landed record once.

    Rows equal in the provenance keys are copies of one record (a page landed
    twice), so a ``distinct`` over this fixed projection removes exactly the
    copies.  Rows are dealt by their provenance first: landed files are small
    for their rows, and few rows are copies, so looking for copies ahead of the
    shuffle would hold most rows of a file in memory and remove next to none.
    Every column is a grouping key, which the optimizer cannot prune, so a
    caller names the ``fields`` it needs.  Plans that branch on the result
    (dimension and facts) share one exchange.  ``rows``, if known, saves counting
    the records.
    """
    return deal_landed(records.select(*PROVENANCE, *fields), records.count() if rows is None else rows).distinct()


def latest_raw_records(
    records: DataFrame, manifests: DataFrame, registry: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """The raw rows of each registered dataset's newest manifest-backed snapshot, each once.

    Landed records hold every weekly snapshot.  The oldest and newest of the
    chosen snapshot ids bound the scan, so Parquet skips files and row groups
    outside them; the semi-join keeps exactly the chosen ones.
    """
    chosen = latest_snapshots(manifests, registry).select("dataset_id", F.col("extract_timestamp").alias("snapshot_id"))
    first, last = chosen.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
    recent = records.where(F.col("snapshot_id").between(first, last))
    return dedupe_landed(recent.join(chosen, list(SNAPSHOT), "left_semi"), fields, rows=recent.count())


def manifest_backed_records(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Landed rows whose snapshot has a manifest (registered or not)."""
    done = manifests.where(F.col("extract_timestamp").isNotNull()).select(
        "dataset_id", F.col("extract_timestamp").alias("snapshot_id")
    )
    return records.join(done, list(SNAPSHOT), "left_semi")


def unregistered_manifests(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """Manifests a load must refuse: unknown dataset (checked first) or no timestamp."""
    known = registry.select("dataset_id", F.lit(True).alias("_known"))
    tagged = manifests.join(known, "dataset_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unregistered")).when(
        F.col("extract_timestamp").isNull(), F.lit("no_timestamp")
    )
    return tagged.select(
        "dataset_id", "extract_timestamp", "total_records", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def landed_page_summary(records: DataFrame) -> DataFrame:
    """Per landed page: distinct records, all rows and the newest load stamp.

    Two stacked aggregations, each with partial aggregation before its
    shuffle, so copies and hot pages collapse early.
    """
    per_record = records.groupBy(*SNAPSHOT, "page_name", "record_no").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_loaded_at").alias("_loaded")
    )
    return per_record.groupBy(*SNAPSHOT, "page_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_rows").alias("rows"),
        F.max("_loaded").alias("last_loaded_at"),
    )


def landed_snapshot_summary(records: DataFrame) -> DataFrame:
    """Per landed snapshot: distinct records and pages, repeats and load stamps."""
    pages = landed_page_summary(records)
    return pages.groupBy(*SNAPSHOT).agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        (F.sum("rows") - F.sum("records")).alias("duplicate_rows"),
        F.max("last_loaded_at").isNotNull().alias("loaded"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def stopped_extracts(records: DataFrame, page_files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Landed snapshots with no manifest: extracts that stopped before committing.

    Rows of committed snapshots are removed first (an anti-join against the
    small manifest table), so only the few stopped snapshots are aggregated,
    not the whole landed history.  ``newer_than_latest`` says whether a
    restart would see the stopped extract as newer than the dataset's last
    good one (NULL without any manifest).
    """
    committed = manifests.where(F.col("extract_timestamp").isNotNull()).select(
        "dataset_id", F.col("extract_timestamp").alias("snapshot_id")
    )
    stopped_records = records.join(committed, list(SNAPSHOT), "left_anti")
    stopped_pages = page_files.select(*SNAPSHOT, "page_name").join(committed, list(SNAPSHOT), "left_anti")
    from_records = landed_snapshot_summary(stopped_records).select(
        *SNAPSHOT,
        F.lit("records").alias("source"),
        F.col("pages").alias("pages_present"),
        F.col("records").alias("records_present"),
    )
    from_pages = stopped_pages.groupBy(*SNAPSHOT).agg(
        F.count_distinct("page_name").cast("int").alias("pages_present")
    ).select(
        *SNAPSHOT,
        F.lit("pages").alias("source"),
        "pages_present",
        F.lit(None).cast("bigint").alias("records_present"),
    )
    stopped = from_records.unionByName(from_pages)
    newest = manifests.groupBy("dataset_id").agg(F.max("extract_timestamp").alias("_newest"))
    return stopped.join(newest, "dataset_id", "left").select(
        *SNAPSHOT,
        "source",
        "pages_present",
        "records_present",
        (F.col("snapshot_id") > F.col("_newest")).alias("newer_than_latest"),
    )


def manifest_reconcile(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each manifest with what landed for its snapshot.

    Only manifests whose snapshot has landed records are reported.  Page lists
    are compared name by name: listed but absent, landed but unlisted.
    """
    pages = landed_page_summary(manifest_backed_records(records, manifests))
    snaps = pages.groupBy(*SNAPSHOT).agg(
        F.sum("records").alias("landed_records"),
        (F.sum("rows") - F.sum("records")).alias("repeated_rows"),
        F.count(F.lit(1)).cast("int").alias("landed_pages"),
    )
    man = manifests.where(F.col("extract_timestamp").isNotNull()).select(
        "dataset_id",
        F.col("extract_timestamp").alias("snapshot_id"),
        "total_records",
        "pages",
    )
    listed = man.select(*SNAPSHOT, F.explode("pages").alias("page_name")).distinct()
    landed_names = pages.select(*SNAPSHOT, "page_name", F.lit(True).alias("_landed"))
    compared = listed.withColumn("_listed", F.lit(True)).join(
        landed_names, [*SNAPSHOT, "page_name"], "full_outer"
    )
    diffs = compared.groupBy(*SNAPSHOT).agg(
        F.count_if(F.col("_landed").isNull()).cast("int").alias("missing_pages"),
        F.count_if(F.col("_listed").isNull()).cast("int").alias("extra_pages"),
    )
    joined = man.join(snaps, list(SNAPSHOT), "inner").join(diffs, list(SNAPSHOT), "left")
    return joined.select(
        "dataset_id",
        F.col("snapshot_id").alias("extract_timestamp"),
        "total_records",
        "landed_records",
        "repeated_rows",
        F.size("pages").cast("int").alias("listed_pages"),
        "landed_pages",
        F.coalesce("missing_pages", F.lit(0)).alias("missing_pages"),
        F.coalesce("extra_pages", F.lit(0)).alias("extra_pages"),
        (F.col("landed_records") == F.col("total_records")).alias("count_matches"),
    )


def _key_not_null(key: Sequence[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def two_newest_snapshots(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per dataset with two or more manifest-backed landed snapshots: the newest ('new') and the one before ('old')."""
    present = manifest_backed_records(records, manifests).select(*SNAPSHOT).distinct()
    w = Window.partitionBy("dataset_id").orderBy(F.col("snapshot_id").desc())
    ranked = present.withColumn("_rank", F.row_number().over(w))
    has_two = ranked.groupBy("dataset_id").agg(F.max("_rank").alias("_n")).where("_n >= 2")
    return (
        ranked.where(F.col("_rank") <= 2)
        .join(has_two.select("dataset_id"), "dataset_id", "left_semi")
        .select(*SNAPSHOT, F.when(F.col("_rank") == 1, "new").otherwise("old").alias("_role"))
    )


def snapshot_revisions(records: DataFrame, manifests: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """Values added, removed or revised between each dataset's two newest snapshots.

    One aggregation keyed by (dataset, key): for each side the record with the
    greatest (page_name, record_no) wins; values compare NULL-safely as text.
    That aggregation sorts its rows first, so they are dealt to tasks by number.
    """
    roles = reliable_checkpoint(two_newest_snapshots(records, manifests))
    first, last = roles.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
    recent = records.where(F.col("snapshot_id").between(first, last)).where(_key_not_null(key))
    rows = deal_landed(recent.join(roles, list(SNAPSHOT), "inner").select(*PROVENANCE, *key, "data_value", "_role"), recent.count())
    order = F.struct("page_name", "record_no")

    def side(role: str):
        return F.max_by(
            F.struct(F.lit(True).alias("present"), F.col("data_value").alias("value")),
            F.when(F.col("_role") == role, order),
        )

    per_key = rows.groupBy("dataset_id", *key).agg(side("old").alias("_old"), side("new").alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~F.col("_old.value").eqNullSafe(F.col("_new.value")), F.lit("revised"))
    )
    return per_key.select(
        "dataset_id",
        *key,
        change.alias("change"),
        F.col("_old.value").alias("old_value"),
        F.col("_new.value").alias("new_value"),
    ).where(F.col("change").isNotNull())
