"""Helpers shared by the streaming jobs: landing a stream input, running a
query until the available input is processed, and idempotent batch sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskflow.session import land_once, work_dir


def stream_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for a stream's checkpoint or output."""
    return f"{work_dir(spark)}/riskflow/streams/{name}-{uuid.uuid4().hex}"


#: Micro-batches in which a stream takes the files that are there when it starts.
MICRO_BATCHES = 8
#: About how many rows ``land_as_arrivals`` writes to a file.  A micro-batch takes several files, one or more per task.
FILE_ROWS = 20_000


def land_as_arrivals(df: DataFrame, name: str, fingerprint: str, order_cols: Sequence[str], file_rows: int = FILE_ROWS) -> str:
    """Write ``df`` as Parquet files split by ``order_cols``, in order within each.

    The folder plays the part of a landing zone that receives input over
    time.  The number of files grows with the rows; rows that hold many
    records each need a smaller ``file_rows``.  Returns the folder path.
    """
    spark = df.sparkSession

    def arrivals() -> DataFrame:
        files = max(MICRO_BATCHES, -(-df.count() // file_rows))
        return df.repartitionByRange(files, *order_cols).sortWithinPartitions(*order_cols)

    folder = land_once(arrivals, spark, f"arrivals-{name}", fingerprint).inputFiles()[0].rsplit("/", 1)[0]
    _stamp_in_order(spark, folder)
    return folder


def read_arrivals(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The files of a landing folder as a stream, those present now in about ``MICRO_BATCHES`` micro-batches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    per_batch = max(1, -(-len(found or ()) // MICRO_BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(folder)


def _stamp_in_order(spark: SparkSession, folder: str) -> None:
    """Give the part files increasing modification times in part order.

    A file stream source picks files up oldest first; the range-partitioned
    parts are numbered in arrival order, so stamping them in that order makes
    the stream see the input in arrival order.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        (st.getPath() for st in fs.listStatus(p) if st.getPath().getName().startswith("part-")),
        key=lambda q: q.getName(),
    )
    base = 1_000_000_000_000
    for i, part in enumerate(parts):
        fs.setTimes(part, base + i * 1000, -1)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream, process everything available now, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed") from query.exception()
    return query


def idempotent_batches(out_path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer: each micro-batch goes to ``<out>/batch=<id>``.

    A batch replayed after a restart finds its folder already complete (the
    _SUCCESS marker) and is skipped, so no batch is written twice; a partly
    written attempt is left aside under a unique name and ignored by readers.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jvm = spark.sparkContext._jvm
        final = jvm.org.apache.hadoop.fs.Path(f"{out_path}/batch={batch_id}")
        fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out_path}/batch={batch_id}/_SUCCESS")):
            return
        tmp = f"{out_path}/_attempt-{batch_id}-{uuid.uuid4().hex}"
        batch.write.format(fmt).mode("error").save(tmp)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), final):
            raise RuntimeError(f"could not publish batch {batch_id} of {out_path}")

    return write


def write_attempt(rows: DataFrame, out_path: str, fmt: str = "parquet") -> str:
    """Write many batches at once, told apart by the column ``batch``, where readers do not see them yet.

    Returns the folder for ``publish_batch``.  Rows are dealt out by batch
    first, so a batch has few files.
    """
    attempt = f"{out_path}/_attempt-{uuid.uuid4().hex}"
    rows.hint("rebalance", "batch").write.format(fmt).mode("error").partitionBy("batch").save(attempt)
    return attempt


def publish_batch(spark: SparkSession, attempt: str, out_path: str, batch_id: int) -> None:
    """Show a batch of ``write_attempt`` to readers, unless it has no rows or is there already."""
    jvm = spark.sparkContext._jvm
    written, final = (jvm.org.apache.hadoop.fs.Path(f"{folder}/batch={batch_id}") for folder in (attempt, out_path))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(written) and not fs.exists(final) and not fs.rename(written, final):
        raise RuntimeError(f"could not publish batch {batch_id} of {out_path}")


def read_batches(spark: SparkSession, out_path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Every completed micro-batch written by ``idempotent_batches`` (with a batch column)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_path}/batch=*")):
        return spark.createDataFrame([], schema).selectExpr("*", "CAST(NULL AS INT) AS batch").limit(0)
    return spark.read.schema(schema).format(fmt).option("basePath", out_path).load(f"{out_path}/batch=*")
