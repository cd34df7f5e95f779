"""Running a streaming query incrementally and reading its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeweave.sources.logs import exists


def start_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start an incremental run (everything available now) without waiting."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def finish(q: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an incremental run has caught up; raise its failure, if any.

    With a limit, a run that takes longer is stopped and ``TimeoutError`` is raised:
    what it has written so far is not the whole result, but a later run resumes there.
    """
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"the stream had not caught up after {timeout_s} seconds")


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process everything available now, then stop (an incremental run).

    A later run with the same checkpoint resumes after the last committed
    micro-batch.
    """
    finish(start_available(writer, checkpoint), timeout_s)


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery | None:
    """Run incrementally and wait, or with a ``trigger`` such as
    ``{"processingTime": "10 seconds"}`` start a query that runs until it is stopped."""
    if trigger is None:
        return run_available(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def batch_path(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on retry is idempotent."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, compression: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch outputs under ``root`` (empty when none was written)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    # The known schema lets an output without data files yet read as empty.
    return spark.read.schema(schema).parquet(root).select(*cols)


def complete(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the folders ``root/<prefix>N`` that were written to the end (with _SUCCESS)."""
    if not exists(spark, root):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path
    p = path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith(prefix)]
    return sorted(int(f.getName()[len(prefix):]) for f in found if fs.exists(path(f, "_SUCCESS")))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder ``root/v=N``."""
    found = complete(spark, root, "v=")
    return version_path(root, found[-1]) if found else None


def version_path(root: str, n: int) -> str:
    return f"{root}/v={n:012d}"
