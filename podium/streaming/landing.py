"""File-stream landing: new CSV files in a landing folder added to bronze, each file once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.sources.landing import numbered_lines, parse_lines, placed_text
from podium.streaming.runner import batch_writer, read_batches, run_foreach


def stream_landing_to_bronze(
    spark: SparkSession,
    folder: str,
    bronze_path: str,
    checkpoint: str,
    columns: Sequence[str],
    keep_source: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add the rows of newly landed files to bronze Parquet, each file once.

    Lines are read as in the batch landing step: each file's first line is
    its header, every other line one row, blank ones too. ``source_file`` is
    the file's name with its folder, e.g. ``athlete_bio/drop_00001.csv``. The
    checkpoint records the files already taken, and a batch repeated after a
    stop replaces its own folder, so a restart takes no file twice.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    write_batch = batch_writer(bronze_path)
    kept = [*columns, "source_file"] if keep_source else list(columns)

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = parse_lines(numbered_lines(batch), columns, keep=("file_name",))
        write_batch(rows.withColumnRenamed("file_name", "source_file").select(*kept), batch_id)

    run_foreach(placed_text(reader.text(folder)), land, checkpoint)
    return read_batches(spark, bronze_path, ", ".join(f"`{c}` string" for c in kept))
