"""Exporting slices for download: display column names and CSV files that read back unchanged.

The CSV writer is told to quote with doubled quotes (not backslashes), to
keep leading and trailing spaces, and to write empty strings as empty
fields, so names with commas, quotes or padding survive; NULL values are
empty fields.  Codes with leading zeros stay text when read back with the
export's schema, and line breaks within a name stay part of it.

``write_slices`` exports all slices at once.  Rows are sorted over the whole cluster, so
a large slice is written by many tasks, and the names of its files sort in record order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicator_mart.operators.ranking import bounded_broadcast
from indicator_mart.operators.slices import SLICE_COLUMNS, rank_order
from indicator_mart.session import reliable_checkpoint

# Display names of the slice columns, in slice column order.
DISPLAY_NAMES = {
    "locationid": "FIPS",
    "locationname": "County",
    "stateabbr": "State",
    "statedesc": "State Name",
    "totalpopulation": "Population",
    "data_value": "Prevalence (%)",
}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
SLICE_SCHEMA = "FIPS string, County string, State string, `State Name` string, Population int, `Prevalence (%)` double"
UNNAMED = "no measure"  # folder of records without one
MOST_TASKS = 100_000  # file names number the tasks with five digits


def display_rename(slice_df: DataFrame, names: dict[str, str] = DISPLAY_NAMES) -> DataFrame:
    """Rename slice columns to their display names (others keep theirs)."""
    return slice_df.withColumnsRenamed({k: v for k, v in names.items() if k in slice_df.columns})


def export_file_name(measureid: str, year: int) -> str:
    return f"{measureid.lower()}_{year}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, in its current order (one file per partition)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)


def write_slices(intermediate: DataFrame, folder: str, file_rows: int = 1_000_000) -> None:
    """Write every slice under ``measureid=.../year=...`` of ``folder``, highest value first.

    Files follow each other by name.  NaN is written as an empty field, like NULL.  A measure whose
    name is empty gets an underscore, as does one of underscores only, because a folder needs a name.
    """
    tasks = int(intermediate.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = [MOST_TASKS] if tasks > MOST_TASKS else []
    named = F.when(F.col("measureid").rlike("^_*$"), F.concat(F.lit("_"), "measureid")).otherwise(F.coalesce("measureid", F.lit(UNNAMED)))
    order = ["measureid", "year", *rank_order(), *(F.col(c).asc_nulls_last() for c in ("stateabbr", "statedesc"))]
    rows = intermediate.select("year", named.alias("measureid"), *SLICE_COLUMNS)
    ordered = rows.repartitionByRange(*number, *order).sortWithinPartitions(*order).withColumn("data_value", F.nanvl("data_value", F.lit(None)))
    writer = display_rename(ordered).write.partitionBy("measureid", "year").option("maxRecordsPerFile", file_rows)
    writer.options(**CSV_OPTIONS).csv(folder)


def read_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all slices: year, measureid, position from 1 through the slice's files, and the six fields.

    Each file is read by one task, in order.  Records are numbered within their files, and
    files by how many records the slice has in those before.
    """
    read = read_csv(spark, folder, f"{SLICE_SCHEMA}, measureid string, year int")
    rows = reliable_checkpoint(read.select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")))
    files = rows.groupBy("measureid", "year", "file").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("measureid", "year").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1
    numbered = rows.join(bounded_broadcast(files.select("file", offset.alias("offset"))), "file")
    name = F.when(F.col("measureid") != UNNAMED, F.when(F.col("measureid").rlike("^_+$"), F.substring("measureid", 2, 2**31 - 1)).otherwise(F.col("measureid")))
    fields = [F.col(f"`{shown}`").alias(field) for shown, field in zip(DISPLAY_NAMES.values(), ("fips", "county", "state", "state_name", "population", "prevalence"))]
    return numbered.select("year", name.alias("measureid"), (F.col("row") + F.col("offset")).alias("position"), *fields)
