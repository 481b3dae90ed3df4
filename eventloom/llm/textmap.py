"""Columns computed from a text column in batches, beside all other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from eventloom.llm.wordhash import chunks


def with_text_columns(df: DataFrame, column: str, make: Callable[[pa.Array], list[pa.Array]], schema: dict[str, str]) -> DataFrame:
    """``df`` with the columns of ``schema`` (name to type), which replace any of those names.

    ``make`` gets the texts of at most 1 MB, or one longer text, and returns an
    array for each of these columns.
    """
    rows = df.drop(*schema)
    names = [f"c{i}" for i in range(len(rows.columns))]
    source = names[rows.columns.index(column)]
    plain = rows.toDF(*names)
    new = [f"n{i}" for i in range(len(schema))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, source):
            yield pa.record_batch([*batch.columns, *make(batch.column(source))], names=[*names, *new])

    types = [f"{f.name} {f.dataType.simpleString()}" for f in plain.schema] + [f"{n} {t}" for n, t in zip(new, schema.values())]
    return plain.mapInArrow(run, ", ".join(types)).toDF(*rows.columns, *schema)
