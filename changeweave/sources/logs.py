"""The keyed log envelope and its readers and writers.

A log is a table of records with the column names of Spark's Kafka source, so
that a file-backed log and a topic read through ``format("kafka")`` are
interchangeable. Logs are always read with an explicit schema: nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))

ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("headers", HEADERS_TYPE),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "partition", "offset"]

PRODUCER_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_time", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

FUNNEL_REPORTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("received", T.LongType()),
    T.StructField("with_profile", T.LongType()),
    T.StructField("with_item", T.LongType()),
])

# Log table names and the topic each one carries.
ORDER_LOG = "order_log"
CONTACT_LOG = "contact_log"
ADDRESS_LOG = "address_log"
ITEM_LOG = "item_log"
MAIL_LOG = "mail_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table with the fixed envelope schema, also one kept in batch folders."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, name)).select(*ENVELOPE_COLUMNS)


def read_log_stream(spark: SparkSession, data_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one log table as a stream, from its earliest record.

    The table may be one file, several files of that name, or a folder of part
    files; the glob in the path covers all three.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a topic from Kafka into the envelope (needs the Kafka connector).

    ``startingOffsets=earliest`` makes the first run start at the beginning;
    later runs resume from the query's checkpoint.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("includeHeaders", "true")
           .load())
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "headers")


def read_lines(spark: SparkSession, data_dir: str, name: str = "producer_lines") -> DataFrame:
    return spark.read.schema(PRODUCER_LINES).parquet(table_path(data_dir, name))


def read_commits(spark: SparkSession, data_dir: str, name: str = "offset_commits") -> DataFrame:
    return spark.read.schema(OFFSET_COMMITS).parquet(table_path(data_dir, name))


def read_funnel_reports(spark: SparkSession, data_dir: str, name: str = "funnel_reports") -> DataFrame:
    return spark.read.schema(FUNNEL_REPORTS).parquet(table_path(data_dir, name))


def write_log(df: DataFrame, path: str, *, compression: str = "gzip",
              partition_by: list[str] | None = None) -> None:
    """Write records as a compressed log table at a new location."""
    w = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Append string key/value records to a Kafka topic, gzip-compressed."""
    out = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if df.isStreaming:
        return (out.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("kafka.compression.type", "gzip")
                .option("topic", topic)
                .option("checkpointLocation", checkpoint)
                .start())
    (out.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.compression.type", "gzip")
     .option("topic", topic).save())
    return None
