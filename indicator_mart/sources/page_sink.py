"""A sink that writes one named file per row: landed pages and manifests.

Snapshots are folders of named files (``page_0000.json`` ..., then
``manifest.json``), which Spark's built-in writers cannot produce: they pick
their own file names and write JSON Lines.  This sink is a Python data source
(``spark.dataSource.register``): each task writes the files of its rows to
``<root>/<dataset_id>/<snapshot_id>/<page_name>`` through ``pyarrow.fs``, so
any file system pyarrow can reach works (local, HDFS, object stores).

Every file is written under a temporary name and then renamed, so a retried
task rewrites the same bytes and readers never see half a file.  Tasks report
only their totals to the driver, never the rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT_NAME = "indicator_page_files"


def _filesystem(root: str):
    from indicator_mart.session import filesystem_for

    return filesystem_for(root)


def write_file(filesystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` atomically: temporary name, then rename."""
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)


@dataclass
class _Written(WriterCommitMessage):
    files: int
    bytes: int


class _PageFileWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.root = options["root"]

    def write(self, iterator):
        filesystem, base = _filesystem(self.root)
        files = 0
        total = 0
        for row in iterator:
            data = row["body"].encode("utf-8")
            path = f"{base}/{row['dataset_id']}/{row['snapshot_id']}/{row['page_name']}"
            write_file(filesystem, path, data)
            files += 1
            total += len(data)
        return _Written(files, total)


class PageFileSink(DataSource):
    """Write rows (dataset_id, snapshot_id, page_name, body) as files under option ``root``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return "dataset_id string, snapshot_id string, page_name string, body string"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _PageFileWriter(self.options)


def register(spark: SparkSession) -> None:
    from indicator_mart.session import ensure_importable

    ensure_importable(spark)
    spark.dataSource.register(PageFileSink)


def write_pages(pages: DataFrame, root: str) -> None:
    """Write each row's ``body`` as ``<root>/<dataset_id>/<snapshot_id>/<page_name>``."""
    register(pages.sparkSession)
    pages.select("dataset_id", "snapshot_id", "page_name", "body").write.format(FORMAT_NAME).mode("append").option(
        "root", root
    ).save()


def exists(path: str) -> bool:
    """Whether a file or folder is there."""
    from pyarrow import fs

    filesystem, base = _filesystem(path)
    return filesystem.get_file_info(base).type != fs.FileType.NotFound


def make_folder(path: str) -> None:
    """Make a folder, if it is not there yet."""
    filesystem, base = _filesystem(path)
    filesystem.create_dir(base, recursive=True)


def remove_folder(path: str) -> None:
    """Remove a folder that the caller has made in this run, with all it holds."""
    filesystem, base = _filesystem(path)
    filesystem.delete_dir(base)


def snapshot_folders_present(spark: SparkSession, root: str, snapshots: list[tuple[str, str]]) -> list[str]:
    """Which of the given (dataset_id, snapshot_id) folders already exist under ``root``."""
    filesystem, base = _filesystem(root)
    from pyarrow import fs

    found = []
    for dataset_id, snapshot_id in snapshots:
        path = f"{base}/{dataset_id}/{snapshot_id}"
        if filesystem.get_file_info(path).type != fs.FileType.NotFound:
            found.append(path)
    return found
