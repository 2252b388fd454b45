"""Merging snapshots into one current table by natural key.

Each key keeps the record of the newest snapshot holding it; within one
snapshot, the record with the greatest (page_name, record_no).  Keys missing
from newer snapshots keep their older record.  ``versions`` counts the
distinct snapshots that held the key.

The merge is associative and idempotent: its state per key is the winning
record (with its ordering) plus the set of snapshot ids seen, and combining
two states takes the greater ordering and the union of the sets.  So merging
snapshots one at a time, all at once, twice, or in any order gives the same
table, which is what lets the streaming variant reuse it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.operators.snapshots import manifest_backed_records

UPSERT_KEY: tuple[str, ...] = ("dataset_id", "locationid", "year", "measureid", "datavaluetypeid")

STATE_COLUMNS = (
    *UPSERT_KEY,
    "data_value",
    "source_snapshot_id",
    "source_page_name",
    "source_record_no",
    "snapshot_ids",
)


def upsert_candidates(records: DataFrame, manifests: DataFrame, key: Sequence[str] = UPSERT_KEY) -> DataFrame:
    """Manifest-backed landed rows with a complete key, as single-row merge states."""
    rows = manifest_backed_records(records, manifests)
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    return rows.select(
        *key,
        "data_value",
        F.col("snapshot_id").alias("source_snapshot_id"),
        F.col("page_name").alias("source_page_name"),
        F.col("record_no").alias("source_record_no"),
        F.array("snapshot_id").alias("snapshot_ids"),
    )


def combine_states(states: DataFrame, key: Sequence[str] = UPSERT_KEY) -> DataFrame:
    """Reduce merge states to one per key (partial aggregation before the shuffle)."""
    order = F.struct("source_snapshot_id", "source_page_name", "source_record_no")
    winner = F.max_by(F.struct("data_value", "source_snapshot_id", "source_page_name", "source_record_no"), order)
    merged = states.groupBy(*key).agg(
        winner.alias("_w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("snapshot_ids")))).alias("snapshot_ids"),
    )
    return merged.select(
        *key,
        F.col("_w.data_value").alias("data_value"),
        F.col("_w.source_snapshot_id").alias("source_snapshot_id"),
        F.col("_w.source_page_name").alias("source_page_name"),
        F.col("_w.source_record_no").alias("source_record_no"),
        "snapshot_ids",
    )


def current_view(states: DataFrame, key: Sequence[str] = UPSERT_KEY) -> DataFrame:
    """The published shape: key, value, the snapshot it came from, and versions."""
    return states.select(
        *key,
        "data_value",
        "source_snapshot_id",
        F.size("snapshot_ids").cast("int").alias("versions"),
    )


def upsert_by_key(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """All manifest-backed snapshots merged at once."""
    return current_view(combine_states(upsert_candidates(records, manifests)))


class KeyedTable:
    """A stored current table that snapshots are merged into.

    Each merge writes a complete new version folder ``v=<n>`` and then a
    ``_COMMITTED`` marker; readers take the newest committed version, so a
    failed merge leaves the previous version readable.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str] = UPSERT_KEY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = tuple(key)

    def _folders(self) -> list[tuple[int, bool]]:
        from pyarrow import fs

        from indicator_mart.session import filesystem_for

        filesystem, base = filesystem_for(self.root)
        if filesystem.get_file_info(base).type == fs.FileType.NotFound:
            return []
        found = []
        for info in filesystem.get_file_info(fs.FileSelector(base)):
            if info.type == fs.FileType.Directory and info.base_name.startswith("v="):
                marker = filesystem.get_file_info(f"{info.path}/_COMMITTED")
                found.append((int(info.base_name[2:]), marker.type != fs.FileType.NotFound))
        return sorted(found)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v, committed in self._folders() if committed]

    def read_state(self) -> DataFrame | None:
        done = self.versions()
        if not done:
            return None
        return self.spark.read.parquet(f"{self.root}/v={done[-1]:06d}")

    def read(self) -> DataFrame:
        state = self.read_state()
        if state is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return current_view(state, self.key)

    def merge(self, new_states: DataFrame) -> int:
        """Merge new single-row states into the table; returns the new version number."""
        current = self.read_state()
        incoming = new_states.select(*self.key, *[c for c in STATE_COLUMNS if c not in self.key])
        combined = incoming if current is None else current.unionByName(incoming)
        merged = combine_states(combined, self.key)
        # A version folder left by a failed merge is skipped, never reused.
        folders = self._folders()
        version = (folders[-1][0] + 1) if folders else 1
        target = f"{self.root}/v={version:06d}"
        merged.write.mode("errorifexists").parquet(target)
        from indicator_mart.session import filesystem_for

        filesystem, base = filesystem_for(target)
        with filesystem.open_output_stream(f"{base}/_COMMITTED") as out:
            out.write(b"")
        return version
