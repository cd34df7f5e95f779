"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeweave.session import stored

__all__ = ["packed", "remainder", "sample", "stored", "table", "unpacked", "utf8"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed(df: DataFrame, *columns: Column) -> DataFrame:
    """All columns of ``df`` in one named ``_row`` beside ``columns``, so that no working name can clash with theirs."""
    return df.select(F.struct(*df.columns).alias("_row"), *columns)


def unpacked(df: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The packed columns ``names`` followed by the columns ``added``, which replace any of the same name."""
    return df.select(*(F.col("_row").getField(c).alias(c) for c in names if c not in added), *added)


def remainder(key: str, n: int) -> Column:
    """crc32 of the key's text modulo ``n``: a stable split of rows (null: 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % n, F.lit(0))


def sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``; all if there are fewer."""
    share = min(1.0, rows / max(1, df.count()))
    chosen = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    return df.where(chosen).limit(rows)


def utf8(text: str) -> Column:
    """The column's UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")
