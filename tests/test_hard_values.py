"""Values that once stopped or bent a job: all made up for these tests."""

import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from eventloom.functions.jsonvalues import as_long
from eventloom.functions.times import local_date_of_millis
from eventloom.operators.reports import property_key_inventory
from eventloom.plans import store, topic
from helpers import tables


def test_time_out_of_range_has_no_date(spark):
    rows = spark.createDataFrame([(0,), (2**63 - 1,), (-(2**63),)], "ms long")
    got = [r[0] for r in rows.select(local_date_of_millis(F.col("ms"), "+08:00").cast("string")).collect()]
    assert got == ["1970-01-01", None, None]


def test_absurd_time_is_rejected_and_the_rest_loads(spark, tmp_path):
    event = '{"distinct_id":"u","event":"e","type":"track","time":%s,"_track_id":1}'
    values = [f"{ms},1,0,10.0.0.1,[{event % 1760000000000},{event % (2**63 - 1)}]" for ms in (1760000000001, 2**63 - 1)]
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    messages.withColumn("kafka_timestamp", F.current_timestamp()).write.parquet(str(tmp_path / "topic_messages.parquet"))
    assert topic.ingest_topic_messages(spark, str(tmp_path)).count() >= 1
    assert "bad_time" in {r.reason for r in topic.message_rejects(spark, str(tmp_path)).collect()}


@pytest.mark.parametrize("text, value", [("12f", 0), ("12d", 0), ("12.7", 12), ("-1e2", -100), (".5", 0), ("NaN", 0), (" 7 ", 7)])
def test_numbers_in_strings(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(F.parse_json(F.to_json(F.struct("t"))).alias("v"))
    assert row.select(F.variant_get("v", "$.t", "variant").alias("x")).select(as_long("x")).first()[0] == value


def test_repeated_property_key_counts_with_its_last_value(spark):
    rows = spark.createDataFrame([('{"a":1,"b":true,"a":"x"}',), ("broken",), (None,)], "raw_properties string")
    got = {(r.property_key, r.value_type, r.rows) for r in property_key_inventory(rows).collect()}
    assert got == {("a", "string", 1), ("b", "boolean", 1)}


def test_reports_read_only_the_columns_they_need(spark):
    plan = store.monthly_event_counts(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "raw_properties" not in plan and "lib_detail" not in plan
