"""Column shaping: aligning union branches, defaults for absent columns,
stacking batches, and the null-timestamp filter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def align_columns(df: DataFrame, schema: StructType,
                  renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns, then select ``schema``'s columns in order, casting
    each and filling the ones ``df`` lacks with typed nulls. Used to line up
    the branches of a union by name."""
    for old, new in (renames or {}).items():
        df = df.withColumnRenamed(old, new)
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add absent columns with their default value. Columns that are present
    keep their values, nulls included (a default never overwrites a null)."""
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
    return df


def concat_series(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack per-batch frames into one, by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def drop_null_timestamps(df: DataFrame, col: str = "ts") -> DataFrame:
    """Rows with a timestamp; the filter reaches the Parquet scan."""
    return df.where(F.col(col).isNotNull())
