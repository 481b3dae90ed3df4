"""The event table on storage: Parquet partitioned by event_month.

Appends are sorted within each month by the deduplication key.  Rewrites
(compaction, expiry, nightly upkeep, erasure) replace only the files that they
read, so events appended meanwhile stay.  They stage their rows under
``_rewrites`` first; one that stops before that is complete changes nothing, and
one that stops later is finished by the next.  One rewrite of a table runs at a
time.

Replaced files that this process wrote itself are deleted once the new ones are
in place.  It deletes no others: those move to ``_replaced``, which readers skip,
and ``superseded_files`` lists them for whoever manages the storage to delete.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.jsonvalues import is_string, object_fields
from ..operators.table import date_range, deduplicate, retained
from ..schemas import DEDUP_KEY, EVENT_TABLE, EVENT_TABLE_COLUMNS


#: Part of the name of every file that this process writes to a table, and the month folders it made.
_RUN = uuid.uuid4().hex[:12]
_folders: set[str] = set()
#: The ``batch=<id>`` folders that this process put in place.
_batches: set[str] = set()


def write_events(rows: DataFrame, path: str, extra: Sequence[str] = ()) -> list[str]:
    """Append event rows partitioned by month, each file sorted by the key; the names of the new files.

    Columns in ``extra`` are stored as well; readers of the table don't see them.
    """
    staged = f"{path.rstrip('/')}/_incoming/{uuid.uuid4().hex}"
    _stage(rows.select(*EVENT_TABLE_COLUMNS, *extra), staged)
    return _install(rows.sparkSession, path, staged, f"load-{_RUN}")


def _stage(rows: DataFrame, folder: str) -> None:
    rows.sortWithinPartitions("event_month", *DEDUP_KEY).write.partitionBy("event_month").parquet(folder)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The table with its declared schema, columns in table order."""
    return spark.read.schema(EVENT_TABLE).parquet(path).select(*EVENT_TABLE_COLUMNS)


def read_files(spark: SparkSession, path: str, names: list[str], schema: StructType = EVENT_TABLE) -> DataFrame:
    """The rows of some of the table's files, named as ``event_month=<month>/<file>``."""
    root = path.rstrip("/")
    if not names:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{n}" for n in names])
    return rows.select(*schema.names)


def scan_events(
    spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Rows with event_date in [start, end], reading only the covered months."""
    return date_range(read_events(spark, path), start, end)


# -------------------------------------------------------------- file moves

# Names of rewritten files begin with one of these and the rewrite's id: with
# the first if the rewrite left one row per key.
_COMPACT, _TRIMMED = "compact-", "trimmed-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _month_files(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """Names of the data files of each month that has any."""
    fs, jvm = _fs(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    out = {}
    for month in fs.listStatus(root) if fs.exists(root) else []:
        name = month.getPath().getName()
        if month.isDirectory() and name.startswith("event_month=") and name[12:].isdigit():
            files = [f.getPath().getName() for f in fs.listStatus(month.getPath())]
            if files := sorted(f for f in files if f[0] not in "._"):
                out[int(name.split("=", 1)[1])] = files
    return dict(sorted(out.items()))


def _move(fs, source, target) -> None:
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move {source} to {target}")


def _staged_files(fs, folder, name: str = "") -> list:
    """Partition folders below ``folder``, each with the paths of its data files."""
    entries = [(e.getPath(), e.isDirectory()) for e in fs.listStatus(folder)]
    files = [p for p, is_folder in entries if not is_folder and p.getName().startswith("part-")]
    out = [(name, files)] if name and files else []
    for p, is_folder in entries:
        if is_folder and "=" in p.getName():
            out += _staged_files(fs, p, f"{name}/{p.getName()}".lstrip("/"))
    return out


def _install(spark: SparkSession, path: str, staged: str, prefix: str) -> list[str]:
    """Move staged files into their partition's folder, under names that begin with ``prefix``."""
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    root, names = path.rstrip("/"), []
    for folder, found in _staged_files(fs, Path(staged)):
        if fs.mkdirs(Path(f"{root}/{folder}")) and not fs.listStatus(Path(f"{root}/{folder}")):
            _folders.add(f"{root}/{folder}")
        for f in found:
            names.append(f"{folder}/{prefix}-{f.getName()}")
            _move(fs, f, Path(f"{root}/{names[-1]}"))
    if _RUN in prefix:
        fs.delete(Path(staged), True)  # staged by this process; what is left are empty folders and markers
    return names


def _take_out(spark: SparkSession, path: str, names: Iterable[str], run: str) -> None:
    """Delete the table's files that this process wrote, and move others to ``_replaced``."""
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    root, folders = path.rstrip("/"), set()
    for name in names:
        file = Path(f"{root}/{name}")
        folders.add(f"{root}/{name.rpartition('/')[0]}")
        if not fs.exists(file):
            continue
        if _RUN in file.getName() or f"{root}/{name.rpartition('/')[0]}" in _batches:
            fs.delete(file, False)
        else:
            _move(fs, file, Path(f"{root}/_replaced/{run}/{name}"))
    for folder in folders & _folders:
        if fs.exists(Path(folder)) and not fs.listStatus(Path(folder)):
            fs.delete(Path(folder), False)
            _folders.discard(folder)


def superseded_files(spark: SparkSession, path: str) -> list[str]:
    """Replaced files that other processes wrote.  Removal is final once they are deleted from the storage."""
    fs, jvm = _fs(spark, path)
    root, out = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_replaced"), []
    if fs.exists(root):
        found = fs.listFiles(root, True)
        while found.hasNext():
            out.append(found.next().getPath().toString())
    return sorted(f for f in out if f.endswith((".parquet", ".txt")) and "/_plan/" not in f)


def _finish(spark: SparkSession, path: str, run: str) -> None:
    """Install what a planned rewrite staged, then take out what it read.

    Each step may have been done before.  New files come first, so a reader
    may meet an event twice, which deduplication settles, but never misses it.
    """
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    root = path.rstrip("/")
    plan = f"{root}/_rewrites/{run}"
    old = [r.value for r in spark.read.text(f"{plan}/files").collect()]
    if fs.exists(Path(f"{plan}/rows")):
        _install(spark, path, f"{plan}/rows", run)
    _take_out(spark, path, old, run)
    if _RUN in run:
        fs.delete(Path(plan), True)
    else:
        _move(fs, Path(plan), Path(f"{root}/_replaced/{run}/_plan"))


def recover(spark: SparkSession, path: str) -> None:
    """Finish rewrites that stopped after all their rows were staged."""
    fs, jvm = _fs(spark, path)
    plans = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_rewrites")
    for plan in fs.listStatus(plans) if fs.exists(plans) else []:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(plan.getPath(), "files/_SUCCESS")):
            _finish(spark, path, plan.getPath().getName())


def replace_files(spark: SparkSession, path: str, names: list[str], stage: Callable[[str], None], prefix: str) -> None:
    """Replace the given files, and no others, by those that ``stage`` writes into the folder it is given."""
    run = prefix + uuid.uuid4().hex[:20] + _RUN
    plan = f"{path.rstrip('/')}/_rewrites/{run}"
    stage(f"{plan}/rows")
    # Once this list is complete the rewrite counts as decided.
    spark.createDataFrame([(n,) for n in names], "value string").coalesce(1).write.text(f"{plan}/files")
    _finish(spark, path, run)


def _rewrite(spark: SparkSession, path: str, files: dict[int, list[str]], transform, prefix: str = _COMPACT) -> None:
    """Replace the given files of each month, and no others, by their transformed rows."""
    if not files:
        return
    names = [f"event_month={month}/{name}" for month, found in files.items() for name in found]

    def stage(folder: str) -> None:
        rows = transform(read_files(spark, path, names)).select(*EVENT_TABLE_COLUMNS)
        _stage(rows.hint("rebalance", F.col("event_month")), folder)

    replace_files(spark, path, names, stage, prefix)


def _compacted(names: list[str]) -> bool:
    """Whether all files of a month come from one rewrite, so no key repeats."""
    return len({n[: len(_COMPACT) + 32] for n in names}) == 1 and names[0].startswith(_COMPACT)


def compact_months(spark: SparkSession, path: str, months: Iterable[int] | None = None) -> None:
    """Deduplicate chosen months (all when None) across appends, sorted by key.

    The key includes event_date, so a key never spans two months and each
    month is compacted on its own.  Months without new files are skipped.
    """
    recover(spark, path)
    chosen = None if months is None else set(months)
    files = _month_files(spark, path)
    due = {m: f for m, f in files.items() if (chosen is None or m in chosen) and not _compacted(f)}
    _rewrite(spark, path, due, deduplicate)


def _kept(d: dt.date, as_of: dt.date, months: int) -> bool:
    y, mo = divmod(d.month - 1 + months, 12)
    y += d.year
    mo += 1
    import calendar

    day = min(d.day, calendar.monthrange(y, mo)[1])
    return dt.date(y, mo, day) > as_of


def _may_expire(month: int, as_of: dt.date, months: int) -> bool:
    """A month can hold expired rows only if its first day is expired."""
    return not _kept(dt.date(month // 100, month % 100, 1), as_of, months)


def expire_months(spark: SparkSession, path: str, as_of: dt.date, months: int = 12) -> None:
    """Remove rows past retention on as_of; a month without any left has no files."""
    recover(spark, path)
    due = {m: f for m, f in _month_files(spark, path).items() if _may_expire(m, as_of, months)}
    _rewrite(spark, path, due, lambda df: df.where(retained(F.col("event_date"), as_of, months)), _TRIMMED)


def upkeep(spark: SparkSession, path: str, as_of: dt.date, months: int = 12) -> None:
    """Nightly upkeep: months with new files or expired rows, deduplicated and expired in one rewrite."""
    recover(spark, path)
    files = _month_files(spark, path)
    due = {m: f for m, f in files.items() if _may_expire(m, as_of, months) or not _compacted(f)}
    _rewrite(spark, path, due, lambda df: deduplicate(df.where(retained(F.col("event_date"), as_of, months))))


def _belongs(ids: Sequence[str]):
    """Whether a row names one of ``ids`` as its user, its anonymous user or any identity."""
    own = F.filter(object_fields(F.col("raw_identities"), "variant"), lambda f: is_string(f["value"]))
    named = F.transform(own, lambda f: F.try_variant_get(f["value"], "$", "string"))
    known = F.concat(F.array("distinct_id", "anonymous_id"), F.coalesce(named, F.array().cast("array<string>")))
    return F.coalesce(F.exists(known, lambda i: i.isin(list(ids))), F.lit(False))


def erase_people(spark: SparkSession, path: str, ids: Sequence[str]) -> list[str]:
    """Remove all rows of the given people; only files that hold any are rewritten.

    Returns ``superseded_files``: copies in files that earlier processes wrote
    stay there until the storage's manager deletes them.
    """
    recover(spark, path)
    if ids:
        rows = spark.read.schema(EVENT_TABLE).parquet(path).where(_belongs(ids))
        place = F.regexp_extract("_metadata.file_path", "event_month=([0-9]+)/[^/]+$", 1).cast("int")
        held: dict[int, list[str]] = {}
        # One short row per file, like the listing that a rewrite needs anyway.
        for r in rows.select(place.alias("month"), "_metadata.file_name").distinct().collect():
            held.setdefault(r.month, []).append(r.file_name)
        _rewrite(spark, path, held, lambda df: df.where(~_belongs(ids)), _TRIMMED)
    return superseded_files(spark, path)


# ----------------------------------------------------- per-batch appends


def append_batch(spark: SparkSession, rows: DataFrame, path: str, batch_id: int, prefix: str = "batch") -> list[int]:
    """Append one micro-batch of event rows, exactly once per batch id; the months that it has events in.

    The batch is staged in a folder of its own.  Before its files move into the
    month folders, their names are noted under ``_batches/<batch>``; a replay of
    the batch (after a failure between write and checkpoint) reads them there
    and takes those files out first.  So the work grows with the batch and not
    with the table.
    """
    tag = f"{prefix}-{batch_id:012d}-{_RUN}"
    attempt = uuid.uuid4().hex
    root = path.rstrip("/")
    staged, notes = f"{root}/_incoming/{tag}-{attempt}", f"{root}/_batches/{prefix}-{batch_id:012d}"
    _stage(rows.select(*EVENT_TABLE_COLUMNS), staged)
    fs, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    if fs.exists(Path(notes)):
        _take_out(spark, path, [r.value for r in spark.read.text(f"{notes}/*").collect()], f"{tag}-{attempt}")
    months = [m.getPath() for m in fs.listStatus(Path(staged)) if m.getPath().getName().startswith("event_month=")]
    names = [f"{m.getName()}/{tag}-{f.getPath().getName()}" for m in months for f in fs.listStatus(m)]
    note = fs.create(Path(f"{notes}/{attempt}"))
    note.write("\n".join(names).encode())
    note.close()
    _install(spark, path, staged, tag)
    return sorted(int(m.getName().removeprefix("event_month=")) for m in months)


def read_beside_batch(spark: SparkSession, path: str, months: Sequence[int], batch_id: int, prefix: str = "batch") -> DataFrame:
    """The table's rows of some months, without those that ``append_batch`` stored for one batch.

    Files of other months and of the batch itself aren't opened.
    """
    own = F.col("_metadata.file_name").startswith(f"{prefix}-{batch_id:012d}-")
    rows = spark.read.schema(EVENT_TABLE).parquet(path)
    return rows.where(F.col("event_month").isin(list(months)) & ~own).select(*EVENT_TABLE_COLUMNS)


def write_keyed(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet", partition_by=(), options=None) -> None:
    """Write a micro-batch side output under ``batch=<id>``, once per batch id.

    The attempt writes to a staging folder of its own; then each of its
    ``<partitions>/batch=<id>`` folders is moved into place unless an earlier
    attempt of the same batch already installed it (a replay reads the same
    input, so that folder holds the same rows).  Folder moves are atomic, so
    a reader sees a batch's folder whole or not at all.
    """
    attempt = uuid.uuid4().hex
    staged = f"{path.rstrip('/')}/_incoming/batch-{batch_id}-{attempt}"
    rows.withColumn("batch", F.lit(batch_id)).write.mode("errorifexists").partitionBy(
        *partition_by, "batch"
    ).format(fmt).options(**(options or {})).save(staged)
    fs, jvm = _fs(rows.sparkSession, path)
    Path = jvm.org.apache.hadoop.fs.Path

    def leaves(folder, depth):
        if depth == 0:
            return [folder]
        out = []
        for st in fs.listStatus(folder):
            if st.isDirectory() and "=" in st.getPath().getName():
                out += leaves(st.getPath(), depth - 1)
        return out

    root = Path(staged)
    for leaf in leaves(root, len(partition_by) + 1):
        relative = leaf.toUri().getPath()[len(root.toUri().getPath()) :].lstrip("/")
        target = Path(f"{path.rstrip('/')}/{relative}")
        if fs.exists(target):
            continue
        fs.mkdirs(target.getParent())
        if not fs.rename(leaf, target):
            raise RuntimeError(f"could not install {relative}")
        _batches.add(f"{path.rstrip('/')}/{relative}")
    # Staged by this attempt: folders already installed were moved out.
    fs.delete(root, True)
