"""Prepares a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is stored as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import queries
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table

STAGES = [
    ("quality classifier", queries.keep_good),
    ("line dedup", queries.drop_boilerplate),
    ("near-duplicate removal", queries.drop_near_duplicates),
    ("source mixing", queries.mix_sources),
    ("byte-level BPE", queries.encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
