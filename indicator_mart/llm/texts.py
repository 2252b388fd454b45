"""Helpers shared by the text operators: reading columns in tasks, building Arrow output."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_or_empty(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """A text column of an Arrow batch as Python strings; NULL reads as the empty text."""
    return [t or "" for t in batch.column(name).to_pylist()]


def slices(texts: list[str], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Index ranges of neighbouring texts of about ``max_chars`` together (one longer text stands alone)."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > max_chars:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def id_and_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns an operator reads, under fixed names, so other columns never clash with its own."""
    return docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
