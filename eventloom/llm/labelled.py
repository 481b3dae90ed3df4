"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import materialize


def fold_of(folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Different texts (text, label int) of at most ``rows`` labelled documents, chosen by a hash of their id.

    The sample is small enough to send to every task, so the documents aren't
    shuffled.  Labels other than 0 and 1 are left out; of several labels for
    one document or text the largest counts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return materialize(found.groupBy("text").agg(F.max("label").alias("label")))
