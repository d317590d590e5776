"""Loading staged CSV lines as they stream in, line by line.

Lines of one delivery (file_name, staged_at) may arrive over several
micro-batches. The loader keeps three small state tables under ``root``:
every delivery seen, every header line, and data lines still waiting for
their header. A data line is loaded once its header is known and its
delivery is the first of its file name: the one seen in the earliest
micro-batch, then the one staged earliest. A name is so never loaded twice,
even if an older delivery arrives late.

Every table is partitioned by load id (``epoch-N``), and pending lines are
kept per epoch and read only by the next one, so a replayed micro-batch
rewrites exactly what it wrote the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.staging import (
    CHANNEL_SCHEMA, CHANNEL_TABLE, LOAD, TIMESTAMP_SCHEMA, TIMESTAMP_TABLE,
)
from tidemark.sinks.tables import (
    held, overwrite_partitions, path_exists, read_stored, remove_own_folder, table_location,
)
from tidemark.sources import staged_csv as csv

DELIVERY_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("staged_at", T.TimestampNTZType()),
    T.StructField(LOAD, T.StringType())])
HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("staged_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()), T.StructField("_header", T.ArrayType(T.StringType())),
    T.StructField(LOAD, T.StringType())])


class LineLoader:
    def __init__(self, spark: SparkSession, root: str, line_schema: T.StructType):
        self.spark = spark
        self.root = root
        self.line_schema = line_schema
        self.deliveries = table_location(root, "state.staged_deliveries")
        self.headers = table_location(root, "state.staged_headers")
        self._own_pending: list[int] = []

    def _pending_path(self, epoch: int) -> str:
        return table_location(self.root, "state.staged_pending") + f"/epoch={epoch}"

    def _pending(self, epoch: int) -> DataFrame:
        path = self._pending_path(epoch)
        if epoch < 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.line_schema)
        return self.spark.read.schema(self.line_schema).parquet(path)

    def apply(self, batch: DataFrame, epoch: int, load_id: str) -> None:
        spark = self.spark
        # The next micro-batch reads an epoch's pending lines; once that one is done, nothing does.
        while self._own_pending and self._own_pending[0] < epoch - 1:
            remove_own_folder(spark, self._pending_path(self._own_pending.pop(0)))
        lines = (self._pending(epoch - 1).unionByName(batch.select(*self.line_schema.names))
                 .withColumn("kind", csv.file_kind()).where(F.col("kind").isNotNull()))
        # The state and raw-table partitions of this load are read by no
        # input of its own, so they are written once, without staging.
        overwrite_partitions(lines.select(*csv.DELIVERY).distinct().withColumn(LOAD, F.lit(load_id)),
                             self.deliveries, [LOAD], staged=False)
        overwrite_partitions(csv.headers_of(lines).withColumn(LOAD, F.lit(load_id)),
                             self.headers, [LOAD], staged=False)
        headers = read_stored(spark, self.headers, HEADER_SCHEMA).select(*csv.DELIVERY, "_header")
        arrived = F.struct(F.substring_index(LOAD, "-", -1).cast("long").alias("epoch"), "staged_at")
        earliest = (read_stored(spark, self.deliveries, DELIVERY_SCHEMA).groupBy("file_name")
                    .agg(F.min(arrived).alias("_first")).select("file_name", "_first.staged_at"))
        data = lines.where(F.col("line_no") > 1)
        (data.join(headers, csv.DELIVERY, "left_anti").select(*self.line_schema.names)
         .write.mode("overwrite").parquet(self._pending_path(epoch)))
        self._own_pending.append(epoch)
        ready = data.join(headers, csv.DELIVERY).join(earliest, csv.DELIVERY, "left_semi")
        # Checked lines feed three writes: store them once for this batch.
        with held(csv.check_lines(ready), table_location(self.root, "state.staged_checked")) as checked:
            self._publish(checked, load_id)

    def _publish(self, checked: DataFrame, load_id: str) -> None:
        accepted = checked.where(F.col("reason").isNull()).withColumn(LOAD, F.lit(load_id))
        overwrite_partitions(accepted.where(F.col("kind") == "channel").select(*CHANNEL_SCHEMA.names),
                             table_location(self.root, CHANNEL_TABLE), [LOAD], staged=False)
        overwrite_partitions(accepted.where(F.col("kind") == "timestamp").select(*TIMESTAMP_SCHEMA.names),
                             table_location(self.root, TIMESTAMP_TABLE), [LOAD], staged=False)
        rejects = (checked.where(F.col("reason").isNotNull())
                   .select("file_name", "line_no", "staged_at", "line", "reason", "kind")
                   .withColumn(LOAD, F.lit(load_id)))
        overwrite_partitions(rejects, table_location(self.root, "quarantine.staged_rejects"), [LOAD],
                             staged=False)
