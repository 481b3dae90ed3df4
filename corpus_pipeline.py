"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, as a table written in between, so
a failed run can go on from the last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.catalog import table, work_dir
from eventloom.llm.decontamination import find_contamination
from eventloom.llm.near_duplicates import drop_near_duplicates
from eventloom.llm.packing import pack_documents
from eventloom.llm.substrings import remove_repeats
from eventloom.llm.tokens import vocabulary
from eventloom.llm.toxicity import fitted, score_toxicity


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage uses renamed, so that they can't clash with a stage's own."""
    return docs.toDF(*[c if c in ("doc_id", "text", "n_chars") else f"c{i}" for i, c in enumerate(docs.columns)])


def _back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return found.select(*_aside(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that are toxic with a probability of 0.7 or more."""
    model = fitted(docs, table(spark, tables, "labels"))
    return _back(score_toxicity(_aside(docs), model).where("toxicity < 0.7"), docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts passages of 20 words and more out of documents if they occur earlier, too."""
    cut = remove_repeats(_aside(docs))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return _back(cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leaves out documents that hold ten words in a row of a benchmark item, or all of a shorter one."""
    found = find_contamination(_aside(docs), table(spark, tables, "benchmark"))
    return _back(found.where("not contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packs the documents' tokens into sequences of at most 2048."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("repeated passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents under ``tables``; the result is the packed sequences."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-")) + "/documents"
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
