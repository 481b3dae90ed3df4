"""Upkeep of the text archive of upload payloads that ``write_archive`` keeps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.erasure import erase_from_lines
from . import event_table
from .topic import ARCHIVE_LINE_END


def _lines(spark: SparkSession, path: str, names: Sequence[str] = ("",)) -> DataFrame:
    root = path.rstrip("/")
    reader = spark.read.schema("value string, day string, batch long").option("lineSep", ARCHIVE_LINE_END)
    return reader.option("basePath", root).text([f"{root}/{n}" for n in names]).withColumnRenamed("value", "line")


def erase_people(spark: SparkSession, path: str, ids: Sequence[str]) -> list[str]:
    """Erase the events of the people ``ids`` from the archive at ``path``.

    Only files that hold such events are replaced, so lines archived meanwhile
    stay.  The new files take the old ones' place in the folder of their batch,
    so a stream that repeats the batch doesn't bring the events back.  Returns
    ``event_table.superseded_files``: files of earlier processes, which the
    storage's manager has to delete.
    """
    event_table.recover(spark, path)
    if ids:
        changed = erase_from_lines(_lines(spark, path).withColumn("file", F.col("_metadata.file_path")), ids)
        name = F.regexp_extract("file", "(day=[^/]*/batch=[^/]*/[^/]*)$", 1)
        # One short row per file.
        held = [r[0] for r in changed.where(~F.col("left").eqNullSafe(F.col("line"))).select(name).distinct().collect()]

        def stage(folder: str) -> None:
            left = erase_from_lines(_lines(spark, path, held), ids).where("left is not null")
            text = left.select(F.col("left").alias("value"), "day", "batch")
            text.write.partitionBy("day", "batch").option("lineSep", ARCHIVE_LINE_END).text(folder)

        if held:
            event_table.replace_files(spark, path, held, stage, "erased-")
    return event_table.superseded_files(spark, path)
