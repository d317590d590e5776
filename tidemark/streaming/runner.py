"""Running a foreachBatch stream to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.sinks.tables import is_folder
from tidemark.sources.tables import table_path


def file_stream(spark: SparkSession, folder: str, schema: StructType | str,
                max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``folder``; ``pattern`` (a file
    name glob) limits it to matching files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def table_stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(folder, pattern) that streams one stored table's files, whether the
    table is a single file or a folder of part files."""
    path = table_path(tables_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir.rstrip("/"), f"{name}.parquet")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop. Progress is kept in
    ``checkpoint``; a later run resumes after the last committed batch."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")


def load_new_files(spark: SparkSession, folder: str, schema: StructType,
                   sink: Callable[[DataFrame, int], None], checkpoint: str,
                   pattern: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Apply every file that has landed in ``folder`` since the last run to
    ``sink(batch, batch_id)``, then stop. Run it on a schedule to pick up new
    data; ``sink`` must be safe to replay for the same batch id (the upsert
    and one-day writers are)."""
    run_available(file_stream(spark, folder, schema, max_files_per_trigger, pattern), sink,
                  checkpoint)
