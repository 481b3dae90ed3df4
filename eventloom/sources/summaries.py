"""Daily summaries on storage, of which single days can be brought up to date.

A day is stored whole as ``event_date=<day>/batch=<number>``.  Readers take its
latest batch, so a refresh adds files for the days that change and touches no others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .event_table import write_keyed


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType(schema.fields).add("batch", "long")).parquet(path)


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The summary as of the latest refresh of each day."""
    rows = _stored(spark, path, schema)
    latest = rows.groupBy("event_date").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["event_date", "batch"], "left_semi").select(*schema.names)


def _write(rows: DataFrame, path: str, batch: int) -> None:
    write_keyed(rows.repartition("event_date"), path, batch, partition_by=("event_date",))  # one file per day


def start_summary(rows: DataFrame, path: str) -> None:
    """Store the first version of a summary in the new folder ``path``."""
    _write(rows, path, 0)


def replace_days(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as the new version of the days that they hold."""
    newest = _stored(rows.sparkSession, path, rows.schema).agg(F.max("batch")).first()[0]
    _write(rows, path, 0 if newest is None else newest + 1)
