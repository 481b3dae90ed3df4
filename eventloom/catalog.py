"""Reading the input tables and locating the job's working folder."""

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets its own."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        root = tempfile.mkdtemp(prefix="eventloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint folder.

    Output tables, stream checkpoints and quarantine folders live beside
    Spark's own checkpoints, in the folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local session without that setting gets
    one of its own, under the system temporary folder.
    """
    root = _shared_root(spark)
    if root.startswith("/") or root.startswith("file:"):
        base = root[5:] if root.startswith("file:") else root
        os.makedirs(base, exist_ok=True)
        return tempfile.mkdtemp(prefix=name + "-", dir=base)
    # Remote file systems: a unique sub-folder name is enough; Spark creates it.
    import uuid

    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Store a small derived dimension once and read it back.

    Settings parsed from their document or address ranges cut into buckets
    are computed through shuffles and Python; the size check before a
    broadcast and every join that uses them would each recompute that.  A
    reliable checkpoint in the shared checkpoint folder computes it once and
    survives the loss of executors.  Streaming frames pass unchanged.
    """
    if df.isStreaming:
        return df
    _shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write one step of a loop as a table and read it back.

    A checkpoint keeps the size that Spark estimated for its plan, and a join's
    estimate is the product of both sides.  In a loop that number gets twice as
    many digits or more with every turn, until it fills the driver's memory.  A
    table is as large as its files, which are written plainly so that their size
    also tells what a broadcast would take.
    """
    path = f"{work_dir(df.sparkSession, 'step')}/rows"
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when its scan yields fewer splits.

    A large table scans as many splits and is returned unchanged (no
    shuffle); a small file that Parquet cannot split (one row group) would
    otherwise leave every core but one idle through the JSON work.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
