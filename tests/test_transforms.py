from pyspark.sql import functions as F

from changeweave.operators import transforms as X
from changeweave.operators.tables import snapshot


def _events(spark):
    # Made-up order events.
    return spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 5.0), ("b", 3, 1.0), (None, 4, 2.0)],
        "key string, offset bigint, price double")


def test_select_map_filter_and_aggregates(spark):
    ev = _events(spark)
    rekeyed = X.select_key(ev, F.col("offset") % 2)
    assert sorted(r.key for r in rekeyed.collect()) == ["0", "0", "1", "1"]
    mapped = X.map_records(ev, price=F.col("price") * 2)
    assert sorted(r.price for r in mapped.collect()) == [2.0, 4.0, 10.0, 20.0]
    assert X.filter_records(ev, F.col("price") > 1.5).count() == 3
    assert {r.key: r["count"] for r in X.count_by_key(ev).collect()} == {"a": 2, "b": 1, None: 1}
    agg = X.aggregate_by_key(ev, "key", F.sum("price").alias("total"))
    assert {r.key: r.total for r in agg.collect()} == {"a": 15.0, "b": 1.0, None: 2.0}


def test_tap_counts_without_changing_rows(spark):
    out, obs = X.tap(_events(spark), "seen")
    assert out.count() == 4
    assert obs.get["records"] == 4


def test_filtered_changelog_hides_older_matching_versions(spark):
    # Made-up versions: key k matched first, then moved to a value that fails.
    versions = spark.createDataFrame(
        [("k", 1, 0, False, "in"), ("k", 2, 0, False, "out"), ("j", 1, 0, False, "in")],
        "key string, offset bigint, partition int, deleted boolean, v string")
    filtered = X.filter_changelog(versions, F.col("v") == "in")
    assert sorted(r.key for r in snapshot(filtered).collect()) == ["j"]
    dropped = X.filter_records(versions, F.col("v") == "in")
    assert sorted(r.key for r in snapshot(dropped).collect()) == ["j", "k"]


def test_large_tables_are_spread_by_their_rows(spark):
    rows = spark.range(3_000).withColumn("k", F.col("id") % 500)
    assert X.spread(rows, 3_000, "k", rows_per_task=100).rdd.getNumPartitions() == 30
    assert X.spread(rows, 1_000, "k", rows_per_task=100) is rows
