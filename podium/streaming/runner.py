"""Sources, sinks and a run-to-completion helper for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.messages import MESSAGE_COLUMNS
from podium.sources.tables import write_zone


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The result topic as a stream, from the earliest offset, in message columns."""
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return stream.select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def file_messages(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages archived as Parquet files in ``folder`` (names matching ``pattern``), as a stream."""
    sample = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    reader = spark.readStream.schema(sample.schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*MESSAGE_COLUMNS)


def table_messages(spark: SparkSession, root: str, table: str = "result_messages") -> DataFrame:
    """The message table ``<root>/<table>.parquet``, one file or a folder of part files, read as a stream."""
    return file_messages(spark, f"{root.rstrip('/')}/{table}.parquet*")


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append a stream to a file table, exactly once, and run it over what is available.

    The file sink logs committed batches next to the data, so a batch
    replayed after a stop is not written twice.
    """
    query = (
        stream.writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
    )
    run_available(query)


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that puts batch N in ``path/batch=N``, replacing it.

    A replayed batch overwrites its own folder, so every batch lands once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")

    return write


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that makes the batch's complete result the newest version of the zone ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_zone(df, path)

    return write


def run_foreach(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Run a stream over what is available, handing each batch to ``writer``."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(writer)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_available(query)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows a :func:`batch_writer` wrote, without the batch column."""
    reader = spark.read
    try:
        return reader.parquet(path).drop("batch")
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
