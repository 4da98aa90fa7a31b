"""Streaming ingest of landed feed payloads.

Payload files arriving in a folder are split into records as they come. The
split is stateless per payload, so no watermark is needed and payloads that
land late in ``fetched_at`` are processed like any other. Payloads are parsed
once: the records sink keeps every record's identity and width, plus the raw
text of records whose width differs from their header. A second stream reads
that sink's committed files and writes the wrong-width records to the reject
sink. Each sink has its own checkpoint and commit log, which makes the output
exactly-once across stops and restarts: a restarted query resumes after the
last committed batch, and readers of a sink folder only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealloom.sources import feed_payloads as FP

PAYLOAD_SCHEMA = "payload_id long, bank string, url string, fetched_at timestamp, body string"
RECORD_COLUMNS = ["payload_id", "record_no", "record_id", "n_fields", "valid"]
REJECT_COLUMNS = ["payload_id", "record_no", "header_fields", "n_fields", "raw"]
RECORD_SINK_SCHEMA = ("payload_id long, record_no int, record_id long, n_fields int, valid boolean, "
                      "header_fields int, raw string")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) if it does not exist yet; nothing is removed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def payload_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Payload files landing under ``source``: a folder, a glob, or a single landed file."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if any(ch in source for ch in "*?[") or is_directory(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True,
                 interval: str = "30 seconds") -> list[StreamingQuery]:
    """Start the record sink, then the reject stream that reads it; returns both queries.

    Records land in ``<output>/records`` and rejects in ``<output>/rejects``;
    progress is kept under ``<checkpoint>/records`` and ``<checkpoint>/rejects``.
    With ``available_now`` the record query finishes before the reject stream
    starts, so the rejects see every record committed in this run; otherwise
    both run continuously, triggered every ``interval``.
    """
    parsed = FP.split_records(payload_stream(spark, source, files_per_batch))
    records = parsed.select(*RECORD_COLUMNS, "header_fields",
                            F.when(~F.col("valid"), F.col("raw")).alias("raw"))

    def start(df: DataFrame, name: str) -> StreamingQuery:
        writer = (df.writeStream.format("parquet")
                  .option("path", f"{output}/{name}")
                  .option("checkpointLocation", f"{checkpoint}/{name}")
                  .outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    first = start(records, "records")
    if available_now:
        first.awaitTermination()
        if first.exception() is not None:
            raise RuntimeError(str(first.exception()))
    else:
        ensure_directory(spark, f"{output}/records")
    rejects = spark.readStream.schema(RECORD_SINK_SCHEMA).parquet(f"{output}/records") \
        .where("NOT valid").select(*REJECT_COLUMNS)
    return [first, start(rejects, "rejects")]


def run_until_caught_up(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Process everything that has landed so far, then stop."""
    for q in start_ingest(spark, source, output, checkpoint, files_per_batch, available_now=True):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_records(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/records").select(*RECORD_COLUMNS)


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/rejects")
