"""Training-order materialisation of token ids in fixed-stride binary shards.

All documents form one stream of token ids, cut into sequences of equal
length. A keyed permutation gives every sequence a global slot. A shard file
holds a range of slots in order, so training reads files front to back and
resumes at any slot by seeking.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.permutation import permuted

#: UTF-8 never uses this byte; in byte-level ids it ends a document and fills the last sequence.
END = b"\xff"


def _cut(frames: Iterable[pd.DataFrame], size: int, end: bytes) -> Iterator[pd.DataFrame]:
    """Cut one partition's stream into sequences, the last one filled with ends."""
    def rows(found: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=["number", "first_doc_id", "ids"]).astype({"first_doc_id": "Int64"})

    number, rest, first = None, bytearray(), None
    for frame in frames:
        found = []
        for doc, start, ids in zip(frame["doc_id"], frame["start"], frame["ids"], strict=True):
            number = int(start) if number is None else number
            if not rest:
                first = doc
            rest += ids + end
            whole = len(rest) // size * size
            for at in range(0, whole, size):
                found.append((number, first, bytes(rest[at:at + size])))
                number, first = number + 1, doc
            del rest[:whole]
        yield rows(found)
    if rest:
        yield rows([(number, first, bytes(rest).ljust(size, end))])


def _write(frames: Iterable[pd.DataFrame], target: str, size: int, per_shard: int) -> Iterator[pd.DataFrame]:
    """Write the sequences of one task, which come in the order of their slots.

    A shard is written under a name of its own and renamed when complete, so
    a repeated task replaces it whole.
    """
    store, folder = fs.FileSystem.from_uri(target)
    shard, out, part = None, None, ""

    def finish() -> None:
        if out is not None:
            out.close()
            store.move(part, f"{folder}/shard-{shard:08d}.bin")

    for frame in frames:
        for own, rows in frame.groupby("shard", sort=False):
            if own != shard:
                finish()
                shard, part = int(own), f"{folder}/.{own:08d}-{uuid.uuid4().hex}"
                out = store.open_output_stream(part)
            out.write(b"".join(rows["ids"]))
        yield frame.assign(offset=frame["slot"] % per_shard * size, crc32=[crc32(ids) for ids in frame["ids"]]).drop(columns="ids")
    finish()


def byte_ids(text: Column) -> Column:
    """Byte-level token ids: the UTF-8 bytes, one id each."""
    return F.coalesce(text, F.lit("")).cast("binary")


def write_shards(docs: DataFrame, target: str, ids: Column, length: int = 2048, per_shard: int = 8192,
                 end: bytes = END, seed: int = 29, id_col: str = "doc_id") -> DataFrame:
    """Write all documents' ids below ``target``; return one row per sequence.

    ``ids`` is a binary column of fixed-width ids as wide as ``end``, which
    follows every document. The result has ``slot, shard, offset`` (bytes
    into ``shard-<number>.bin``), ``first_doc_id`` (the document the sequence
    starts in) and ``crc32``. Null ids are an empty document; repeated rows
    are written one by one; an empty table writes nothing.

    ``docs`` must give its rows in the same partitions and order each time it
    is read, as stored tables do: a first pass only measures the partitions,
    and the second numbers their sequences from there. The payload is
    shuffled once.
    """
    size = length * len(end)
    spark = docs.sparkSession
    part = F.spark_partition_id()
    stream = docs.select(F.col(id_col).cast("long").alias("doc_id"), ids.alias("ids"), part.alias("part"))
    sizes = stream.groupBy("part").agg(F.sum(F.coalesce(F.octet_length("ids"), F.lit(0)) + len(end)).alias("bytes"))
    # One row per partition of the input, whatever its number of documents.
    ends = sizes.select("part", F.ceil(F.col("bytes") / size).alias("n")).withColumn(
        "end", F.sum("n").over(Window.orderBy("part"))).toPandas()
    if ends.empty:
        return spark.createDataFrame([], "slot long, shard long, offset long, first_doc_id long, crc32 long")
    total, starts = int(ends["end"].max()), dict(zip(ends["part"], ends["end"] - ends["n"], strict=True))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _cut((f.assign(start=f["part"].map(starts)) for f in frames if len(f)), size, end)

    sequences = stream.mapInPandas(cut, "number long, first_doc_id long, ids binary")
    placed = sequences.select(permuted(F.col("number"), total, seed).alias("slot"), "first_doc_id", "ids").withColumn(
        "shard", F.floor(F.col("slot") / per_shard))
    store, folder = fs.FileSystem.from_uri(target)
    store.create_dir(folder)
    shards = -(-total // per_shard)
    return (placed.repartitionByRange(shards, "shard").sortWithinPartitions("slot")
            .select("slot", "shard", "first_doc_id", "ids")
            .mapInPandas(lambda frames: _write(frames, target, size, per_shard),
                         "slot long, shard long, first_doc_id long, offset long, crc32 long")
            .select("slot", "shard", "offset", "first_doc_id", "crc32"))


def read_sequences(target: str, slot: int = 0, length: int = 2048, per_shard: int = 8192, width: int = 1) -> Iterator[bytes]:
    """The sequences from ``slot`` on, in training order."""
    store, folder = fs.FileSystem.from_uri(target)
    size, shard = length * width, slot // per_shard
    offset = slot % per_shard * size
    while store.get_file_info(path := f"{folder}/shard-{shard:08d}.bin").type == fs.FileType.File:
        with store.open_input_file(path) as shard_file:
            shard_file.seek(offset)
            while ids := shard_file.read(size):
                yield ids
        shard, offset = shard + 1, 0
