"""Intermediate results below the cluster's shared folder, and columns that pass through an operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    The result no longer depends on the steps before it, so a lost executor
    costs no recomputation, and its measured size lets Spark choose joins.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pass_texts_in_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand Python at most ``rows`` rows at a time.

    Spark's default of 10,000 suits narrow rows; that many whole texts would
    take a large part of an executor's memory in every task. Very long texts
    are held back by Spark's own limit of 64 MB. The setting is read when a result is
    computed, so the session keeps it; it changes no results.
    """
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(size)) <= rows:
        spark.conf.set(size, str(rows))


@dataclass(frozen=True)
class Aside:
    """The columns of a table under names that no operator uses itself."""

    names: dict[str, str]

    @property
    def columns(self) -> list[Column]:
        return [F.col(f"`{name}`").alias(held) for name, held in self.names.items()]

    def back(self, but: str | None = None, **changed: Column) -> list[Column]:
        """All columns under their own names again, without ``but`` and with ``changed`` values."""
        return [changed.get(name, F.col(held)).alias(name) for name, held in self.names.items() if name != but]


def set_aside(df: DataFrame) -> Aside:
    return Aside({name: f"column {i}" for i, name in enumerate(df.columns)})
