"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most; the sample is the same on every run.
TRAINING_ROWS = 20_000


def remainder(column: str, parts: int) -> Column:
    """crc32 of an id as text, modulo `parts`."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, label: str, parts: int, held_out: int, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of up to `rows` labelled documents outside the held-out part, in pseudo-random order of id.

    Rows without an id or a label are left out.  The chosen ids are few, so documents aren't shuffled.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (remainder("doc_id", parts) != held_out))
    chosen = usable.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
