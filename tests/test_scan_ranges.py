"""Ranges and buckets hold about equally many rows, whatever the values' spread."""
from pyspark.sql import functions as F

from changeweave.operators.ranges import range_bounds, range_number
from changeweave.operators.scan import ORDER_NUM, Agg, hot_groups, running


def with_outlier(spark, n=4_000):
    rows = spark.range(n).select(F.lit("k").alias("g"), F.col("id").alias("at"), (F.col("id") % 7).alias("v"))
    return rows.union(spark.createDataFrame([("k", 10**15, 3), ("other", 5, 1)], "g string, at long, v long"))


def test_an_outlier_does_not_gather_a_hot_group_in_one_bucket(spark):
    df = with_outlier(spark).withColumn(ORDER_NUM, F.col("at"))
    hot = hot_groups(df, ["g"], ORDER_NUM, 500)
    assert [r.g for r in hot.collect()] == ["k"]
    sizes = (df.join(hot, "g").groupBy(F.size(F.filter("_cuts", lambda x: x < F.col("at")))).count().collect())
    assert len(sizes) >= 8 and max(r["count"] for r in sizes) <= 1_000


def test_running_sums_are_the_same_with_and_without_buckets(spark):
    df = with_outlier(spark, 900).withColumn("u", F.col("v"))
    aggs = [Agg("total", "sum", "v"), Agg("before", "last", "u", inclusive=False)]
    one, many = (sorted(map(tuple, running(df, ["g"], ["at"], aggs, F.col("at"), rows_per_bucket=n).collect()))
                 for n in (10_000, 50))
    assert one == many and len(one) == 902


def test_range_numbers_count_the_bounds_below(spark):
    df = with_outlier(spark, 1_000)
    bounds = range_bounds(df, "at", 20)
    got = df.select("at", range_number(F.col("at"), bounds).alias("r")).collect()
    assert all(r.r == sum(b < r.at for b in bounds) for r in got)
    assert range_bounds(df.limit(0), "at", 20) == []
