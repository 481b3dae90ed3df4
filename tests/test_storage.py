"""The month-partitioned event table: appends, replays, compaction and expiry."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventloom.operators.table import deduplicate
from eventloom.plans.topic import loaded_events
from eventloom.sources import event_table

from helpers import spark_rows, tables


def _rows(spark):
    return spark.read.parquet(os.path.join(tables("sf0.001"), "event_store.parquet"))


def _months(path):
    return sorted(n for n in os.listdir(path) if n.startswith("event_month=") and _files(path, n))


def _files(path, month):
    return sorted(n for n in os.listdir(os.path.join(path, month)) if n.endswith(".parquet"))


def _everything(path):
    """All data files below the table's folder, wherever they are."""
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


def test_replayed_batch_is_stored_once(spark, tmp_path):
    rows = _rows(spark)
    path = str(tmp_path / "events")
    event_table.append_batch(spark, rows, path, 0)
    event_table.append_batch(spark, rows, path, 0)
    event_table.append_batch(spark, rows.limit(5), path, 1)
    stored = event_table.read_events(spark, path)
    assert stored.count() == rows.count() + 5
    # The earlier attempt of batch 0 leaves no copy.
    assert len(_everything(path)) == len(stored.inputFiles())


def test_replay_after_a_restart_moves_the_earlier_attempt_aside(spark, tmp_path, monkeypatch):
    rows, path = _rows(spark), str(tmp_path / "events")
    monkeypatch.setattr(event_table, "_RUN", "anotherproces")
    event_table.append_batch(spark, rows, path, 0)
    monkeypatch.undo()
    event_table.append_batch(spark, rows, path, 0)
    assert event_table.read_events(spark, path).count() == rows.count()
    assert event_table.superseded_files(spark, path)


def test_side_output_keeps_the_first_complete_attempt(spark, tmp_path):
    path = str(tmp_path / "side")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, day string")
    event_table.write_keyed(df, path, 3, partition_by=("day",))
    event_table.write_keyed(df, path, 3, partition_by=("day",))
    event_table.write_keyed(df.limit(1), path, 4, partition_by=("day",))
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("id", "day", "batch").collect()) == [
        (1, "a", 3),
        (1, "a", 4),
        (2, "b", 3),
    ]


def test_compaction_deduplicates_and_is_idempotent(spark, tmp_path):
    rows = _rows(spark)
    path = str(tmp_path / "events")
    event_table.write_events(rows, path)
    event_table.write_events(rows.limit(50), path)
    event_table.compact_months(spark, path)
    once = spark_rows(event_table.read_events(spark, path))
    assert once == spark_rows(deduplicate(rows).select(*event_table.EVENT_TABLE_COLUMNS))
    event_table.compact_months(spark, path)
    assert spark_rows(event_table.read_events(spark, path)) == once


def test_expiry_drops_whole_months_and_keeps_the_rest(spark, tmp_path):
    rows = _rows(spark)
    path = str(tmp_path / "events")
    event_table.write_events(rows, path)
    before = _months(path)
    as_of = dt.date(2026, 9, 15)
    event_table.expire_months(spark, path, as_of)
    kept = event_table.read_events(spark, path)
    assert kept.where(F.add_months("event_date", 12) <= F.lit(as_of)).count() == 0
    assert kept.count() == rows.where(F.add_months("event_date", 12) > F.lit(as_of)).count()
    after = _months(path)
    assert set(after) < set(before)
    assert all(m >= "event_month=202509" for m in after)
    event_table.expire_months(spark, path, as_of)
    assert _months(path) == after
    assert not (set(before) - set(after)) & set(os.listdir(path))
    expired = F.add_months("event_date", 12) <= F.lit(as_of)
    assert spark.read.parquet(*_everything(path)).where(expired).count() == 0


def _about(row, ids):
    try:
        own = json.loads(row.raw_identities)
    except ValueError:
        own = {}
    values = own.values() if isinstance(own, dict) else []
    return bool({row.distinct_id, row.anonymous_id, *(v for v in values if isinstance(v, str))} & set(ids))


def test_erased_people_leave_no_copy(spark, tmp_path):
    path = str(tmp_path / "events")
    rows = _rows(spark)
    event_table.write_events(rows, path)
    event_table.write_events(rows.limit(40), path)
    all_rows = event_table.read_events(spark, path).collect()
    by_identity = next(v for r in all_rows for v in json.loads(r.raw_identities or "{}").values() if isinstance(v, str) and v != r.distinct_id)
    ids = [all_rows[0].distinct_id, by_identity]
    kept = [r for r in all_rows if not _about(r, ids)]
    assert 0 < len(kept) < len(all_rows)
    untouched = {m: _files(path, m) for m in _months(path)}
    for r in all_rows:
        if _about(r, ids):
            untouched.pop(f"event_month={r.event_month}", None)
    assert event_table.erase_people(spark, path, []) == []
    assert event_table.read_events(spark, path).count() == len(all_rows)
    for _ in range(2):
        assert event_table.erase_people(spark, path, ids) == []
        assert sorted(map(repr, event_table.read_events(spark, path).collect())) == sorted(map(repr, kept))
        assert all(_files(path, m) == files for m, files in untouched.items())
        left = spark.read.schema(event_table.EVENT_TABLE).parquet(*_everything(path)).collect()
        assert not any(_about(r, ids) for r in left)


def test_erasure_names_copies_that_other_processes_left(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "events")
    monkeypatch.setattr(event_table, "_RUN", "anotherproces")
    event_table.write_events(_rows(spark), path)
    monkeypatch.undo()
    user = event_table.read_events(spark, path).first().distinct_id
    left = event_table.erase_people(spark, path, [user])
    assert event_table.read_events(spark, path).where(F.col("distinct_id") == user).count() == 0
    assert spark.read.parquet(*left).where(F.col("distinct_id") == user).count() > 0


def test_events_appended_during_a_rewrite_stay(spark, tmp_path, monkeypatch):
    rows = _rows(spark)
    path = str(tmp_path / "events")
    event_table.write_events(rows, path)
    late = rows.limit(3).withColumn("_track_id", F.lit(-7).cast("long"))

    def append_meanwhile(df):
        event_table.append_batch(spark, late, path, 7)
        return deduplicate(df)

    monkeypatch.setattr(event_table, "deduplicate", append_meanwhile)
    event_table.compact_months(spark, path)
    stored = event_table.read_events(spark, path)
    assert stored.where("_track_id = -7").count() == 3
    assert stored.count() == deduplicate(rows).count() + 3


def test_next_run_finishes_a_rewrite_that_stopped_halfway(spark, tmp_path, monkeypatch):
    rows = _rows(spark)
    path = str(tmp_path / "events")
    event_table.write_events(rows, path)
    event_table.write_events(rows, path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(event_table, "_finish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            event_table.compact_months(spark, path)
    assert event_table.read_events(spark, path).count() == 2 * rows.count()
    event_table.recover(spark, path)
    once = spark_rows(deduplicate(rows).select(*event_table.EVENT_TABLE_COLUMNS))
    assert spark_rows(event_table.read_events(spark, path)) == once


def test_upkeep_skips_months_without_new_files(spark, tmp_path):
    rows = _rows(spark)
    path = str(tmp_path / "events")
    event_table.write_events(rows, path)
    as_of = rows.agg(F.min("event_date")).first()[0]  # nothing has expired yet
    event_table.upkeep(spark, path, as_of)
    before = {m: _files(path, m) for m in _months(path)}
    touched = max(before)
    new = rows.where(F.col("event_month") == int(touched.split("=")[1])).limit(1)
    event_table.write_events(new, path)
    event_table.upkeep(spark, path, as_of)
    after = {m: _files(path, m) for m in _months(path)}
    assert {m for m in before if before[m] != after[m]} == {touched}
