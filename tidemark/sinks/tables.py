"""Path-based Parquet tables with staged publishing.

A table named ``schema.table`` lives at ``<root>/schema/table``. Writers
compute the complete next contents, write them to a staging folder beside the
table, and only then publish them over the table. Partitioned tables are
republished partition by partition (dynamic overwrite), so a load rewrites
only the partitions it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_location(root: str, name: str) -> str:
    """``raw_data.stock_data`` -> ``<root>/raw_data/stock_data``."""
    return f"{root.rstrip('/')}/" + "/".join(name.split("."))


# Tables this process has written. Only their earlier versions are deleted.
_written: set[str] = set()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _hadoop_path(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a published table; a missing table reads as empty when a schema is given."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: list[str] | None = None) -> bool:
    """Create an empty table if none exists; keep existing rows. Returns True if created."""
    if path_exists(spark, path):
        return False
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def _layout(df: DataFrame, partition_by: list[str] | None) -> StructType:
    """Schema of the stored table: data columns, then partition columns."""
    parts = partition_by or []
    fields = [f for f in df.schema.fields if f.name not in parts]
    fields += [df.schema[p] for p in parts]
    return StructType(fields)


def _clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by the table's partition columns before a partitioned write.

    The rebalance hint lets adaptive execution split a large partition over
    several tasks and merge small ones, so each output partition gets a few
    well-sized files instead of one file per task per partition.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _stage(df: DataFrame, path: str, partition_by: list[str] | None) -> str:
    staging = f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"
    writer = _clustered(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    return staging


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  allow_empty: bool = True) -> DataFrame:
    """Replace the whole table with ``df``.

    ``df`` may read the table it replaces: the new contents are written once,
    to a staging folder. The old table is then moved aside and the new one
    moved in; if that fails, the old one is moved back. An old table that an
    earlier run wrote stays beside the new one as ``<path>.__old-<id>``, for the
    caller to keep or delete. With ``allow_empty=False`` an empty result raises
    and the published table stays as it was. A table that does not exist yet is written directly.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        # Nothing published yet, so nothing to protect: Spark commits the
        # files only when the whole write succeeds.
        if not allow_empty and df.isEmpty():
            raise ValueError(f"refusing to create {path} from an empty result")
        writer = _clustered(df, partition_by).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        _written.add(path)
        return spark.read.schema(_layout(df, partition_by)).parquet(path)
    staging = _stage(df, path, partition_by)
    staged = spark.read.schema(_layout(df, partition_by)).parquet(staging)
    if not allow_empty and staged.isEmpty():
        remove_own_folder(spark, staging)
        raise ValueError(f"refusing to replace {path} with an empty result")
    old = f"{path.rstrip('/')}.__old-{uuid.uuid4().hex[:12]}"
    _rename(spark, path, old)
    try:
        _rename(spark, staging, path)
    except BaseException:
        _rename(spark, old, path)
        raise
    spark.catalog.refreshByPath(path)
    if path in _written:
        remove_own_folder(spark, old)
    _written.add(path)
    return spark.read.schema(_layout(df, partition_by)).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         staged: bool = True) -> bool:
    """Publish ``df`` over the partitions it holds; other partitions stay.

    With ``staged`` (the default) the rows are first written to a staging
    folder, which is required whenever ``df`` reads the partitions it
    replaces. Callers that write partitions no input reads (a new load id)
    pass ``staged=False`` and write once. Writing nothing leaves the table as
    it was. Returns whether anything was written.
    """
    spark = df.sparkSession
    if not staged:
        (_clustered(df, partition_by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
        return True
    staging = _stage(df, path, partition_by)
    staged_rows = spark.read.schema(_layout(df, partition_by)).parquet(staging)
    wrote = not staged_rows.isEmpty()
    if wrote:
        (staged_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
    remove_own_folder(spark, staging)
    return wrote


@contextmanager
def held(df: DataFrame, path: str, partition_by: list[str] | None = None) -> Iterator[DataFrame]:
    """``df`` written once beside the table at ``path`` and read from there
    while a load uses it; the copy is removed afterwards."""
    folder = _stage(df, path, partition_by)
    try:
        yield df.sparkSession.read.schema(_layout(df, partition_by)).parquet(folder)
    finally:
        remove_own_folder(df.sparkSession, folder)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Name a projection without storing it; replaces a view of the same name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
