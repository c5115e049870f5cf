"""Streaming sources and sinks.

A table folder doubles as a file-stream source: each ``<name>.parquet`` file
that lands in it is picked up once, in arrival order, with offsets kept in the
query's checkpoint. A Kafka topic is the production source of the same
messages; ``kafka_messages`` maps it onto the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import job_dir

STREAM_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), False),
        T.StructField("stream", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("produced_at", T.TimestampNTZType(), True),
        T.StructField("payload", T.StringType(), False),
    ]
)

FEATURE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.StringType(), False),
        T.StructField("feature_name", T.StringType(), False),
        T.StructField("feature_value", T.DoubleType(), True),
        T.StructField("feature_type", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("feature_ts", T.TimestampNTZType(), False),
        T.StructField("ttl_seconds", T.LongType(), True),
        T.StructField("metadata", T.StringType(), True),
        T.StructField("written_at", T.TimestampNTZType(), False),
    ]
)

SCHEMAS = {"stream_messages": STREAM_MESSAGES_SCHEMA, "feature_log": FEATURE_LOG_SCHEMA}


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``<name>.parquet``, a file or a folder of part files, with a declared schema."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a glob, the path may name a single file as well as a folder.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}[.]parquet")


def kafka_messages(spark: SparkSession, servers: str, topics: str, max_offsets_per_trigger: int = 100_000) -> DataFrame:
    """Messages from Kafka topics mapped to the stream_messages columns.

    The topic name is the stream name; the record key is the message id and
    the value the JSON payload. Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("message_id"),
        F.col("topic").alias("stream"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("timestamp_ntz").alias("produced_at"),
        F.col("value").cast("string").alias("payload"),
    )


def run_available(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    store: str | None = None,
    reduce_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Append everything available now of the streamed ``rows`` to a Parquet table; return its path.

    ``store`` holds the checkpoint and the table. A call with the same ``store`` resumes
    there; without one, a new folder under the shared folder is used. The file sink
    writes each row exactly once.

    ``reduce_batch`` condenses every micro-batch before it is stored. A batch replayed
    after a crash is then appended again, whole, so readers must fold the stored rows with
    a function that copies do not change, such as a maximum or a union.
    """
    store = (store or job_dir(spark, name)).rstrip("/")
    table = f"{store}/table"
    writer = rows.writeStream.option("checkpointLocation", f"{store}/checkpoint").trigger(availableNow=True)
    if reduce_batch is None:
        query = writer.outputMode("append").format("parquet").option("path", table).start()
    else:
        query = writer.foreachBatch(lambda batch, _: reduce_batch(batch).write.mode("append").parquet(table)).start()
    query.awaitTermination()
    return table


def read_sink(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a sink folder; an empty run gives an empty frame of ``schema``."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except Exception as err:  # no file was written: nothing arrived
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


FILINGS_SCHEMA = T.StructType(
    [
        T.StructField("accession_no", T.StringType(), False),
        T.StructField("company_id", T.StringType(), False),
        T.StructField("cik", T.StringType(), False),
        T.StructField("form_type", T.StringType(), False),
        T.StructField("filing_date", T.DateType(), False),
        T.StructField("period_end_date", T.DateType(), True),
        T.StructField("url", T.StringType(), False),
        T.StructField("content", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), False),
    ]
)
SCHEMAS["filings"] = FILINGS_SCHEMA


def publish_to_kafka(df: DataFrame, servers: str, topic: str, key: str, checkpoint: str | None = None):
    """Publish rows as JSON records keyed by ``key`` to a Kafka topic.

    Works for batch frames (one write) and streaming frames (a started query
    with the given checkpoint). Needs the Kafka connector on the classpath.
    """
    records = df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))
    if df.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
