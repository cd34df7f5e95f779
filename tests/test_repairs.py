"""Cases in which stored tables, streams and decoders once went wrong."""
import os

from pyspark.sql import functions as F

from changeweave.functions.text import canonical_name
from changeweave.operators import records as R
from changeweave.operators.tables import apply_changes
from changeweave.plans.logs import split_lines
from changeweave.plans.orders import rekey, write_rekeyed
from changeweave.sources.logs import ENVELOPE, ORDER_LOG, read_log
from changeweave.streaming.jobs import read_order_counts, run_order_counts


def test_streams_read_a_file_several_files_and_a_folder(spark, small, scratch):
    log = read_log(spark, small, ORDER_LOG)
    log.repartition(3).write.parquet(f"{scratch}/folder/{ORDER_LOG}.parquet")
    log.coalesce(1).write.parquet(f"{scratch}/tmp")
    part = next(f for f in os.listdir(f"{scratch}/tmp") if f.endswith(".parquet"))
    os.makedirs(f"{scratch}/file")
    os.link(f"{scratch}/tmp/{part}", f"{scratch}/file/{ORDER_LOG}.parquet")
    found = []
    for kind in ("folder", "file"):
        run_order_counts(spark, f"{scratch}/{kind}", f"{scratch}/out-{kind}")
        found.append(sorted(map(tuple, read_order_counts(spark, f"{scratch}/out-{kind}").collect())))
    assert found[0] == found[1] and found[0]


def test_an_older_upsert_does_not_revive_a_deleted_key(spark):
    columns = "key string, city string, offset long, partition int, deleted boolean"
    table = spark.createDataFrame([("1", None, 9, 0, True)], columns)
    late = spark.createDataFrame([("1", "Lima", 5, 0, False), ("2", "Bonn", 6, 0, False)], columns)
    live = apply_changes(table, late).where(~F.col("deleted"))
    assert [r.key for r in live.collect()] == ["2"]


def test_only_one_trailing_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("f", "t", 1, "k:v\r\r"), ("f", "t", 2, "k:v\r"), ("f", "t", 3, "k:v\r\n")],
                                  "file string, topic string, line_no int, line string")
    ok, _ = split_lines(lines)
    assert [r.value for r in ok.orderBy("line_no").collect()] == ["v\r", "v", "v\r\n"]


def test_nan_is_not_json(spark):
    row = [("ITEM", 0, 1, None, "1", '{"id":"1","description":"x","price":NaN}', None)]
    log = spark.createDataFrame(row, ENVELOPE)
    assert R.decode(log, R.ITEM).first().reason == R.MALFORMED


def test_canonical_names_are_stable():
    for name in ("ΐa", "  São   Paulo ", "é"):
        once = canonical_name(name)
        assert canonical_name(once) == once


def test_orders_of_one_customer_are_written_by_several_tasks(spark, scratch):
    orders = spark.range(0, 4_000, 1, 6).select(
        "id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("customer_id"), F.lit(1).alias("item_id"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"))
    write_rekeyed(rekey(orders), f"{scratch}/rekeyed")
    back = spark.read.parquet(f"{scratch}/rekeyed").where("customer_id = 7")
    assert back.count() == 2_001
    assert back.select("partition").distinct().count() == 1
    assert back.select(F.input_file_name()).distinct().count() == 6
