"""Audits of the raw tables as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.differences import minimal_keys
from tidemark.sources.tables import read_table

RAW_TABLES = ["listings", "price_history", "quote_responses", "column_batches", "user_session_channel", "session_timestamp",
              "staged_csv_lines", "resent_csv_lines"]


def minimal_table_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minimal set of columns that identifies a row, per raw table."""
    found = []
    for name in RAW_TABLES:
        keys, repeats = minimal_keys(read_table(spark, tables_dir, name))
        found += [(name, ",".join(key), len(key), repeats) for key in keys]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int, n_repeats bigint")
