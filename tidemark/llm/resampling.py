"""Draws the documents that look most like a target collection.

Hashed word and word-pair counts of both collections give every bucket a
gain, the log of how much likelier the target uses it. A document's weight is
its mean gain. Gumbel noise on the weights turns "take the highest scores"
into a draw without replacement in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.permutation import numbered
from tidemark.llm.storage import stored

#: Thresholds that one count job tries: an interval shrinks to a sixteenth each time.
TRIED = 15
#: A text is split into words this many bytes at a time.
PIECE_BYTES = 1 << 20
_OTHER = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_TO_SPACE = bytes.maketrans(_OTHER, b" " * len(_OTHER))
LAST_ID = (1 << 63) - 1


def feature_buckets(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Word counts and the buckets of all words and pairs of neighbouring words.

    Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z is lower-cased.
    """
    raw, start, last = (text or "").encode().lower().translate(_TO_SPACE), 0, []
    while start < len(raw):
        end = raw.find(b" ", start + PIECE_BYTES)
        end = len(raw) if end < 0 else end
        words = raw[start:end].split()
        row = last + words
        pairs = map(b" ".join, zip(row, row[1:], strict=False))
        sums = np.fromiter(map(crc32, words), np.int64, len(words))
        both = np.fromiter(map(crc32, pairs), np.int64, max(0, len(row) - 1))
        yield len(words), np.concatenate([sums, both]) % buckets
        start, last = end, row[-1:]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole column ``text`` each bucket has."""
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    sums = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    # At most one row per bucket.
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down."""
    width, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + width) / ((s + 1) * (t_all + width))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def noise(seed: int, key: int | None) -> int:
    """Gumbel noise in thousandths that depends on the seed and the id alone."""
    h = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row."""
    def rate(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            keys = [None if key is None else int(key) for key in frame["doc_id"]]
            for key, text in zip(keys, frame["text"], strict=True):
                words = features = total = 0
                for n, found in feature_buckets(text, len(gains)):
                    words, features, total = words + n, features + len(found), total + int(gains[found].sum())
                weight = total // features if features else 0
                rows.append((words, features, weight, weight + noise(seed, key)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"]).assign(
                doc_id=pd.array(keys, "Int64"))

    # Ids travel as text: pandas would turn a column with nulls into doubles.
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(rate, "n_words long, n_features long, weight long, score long, doc_id long")


def _highest(rows: DataFrame, value: Column, wanted: int) -> int:
    """The highest threshold that at least ``wanted`` rows reach.

    The interval between the least and the greatest value is narrowed by
    exact counts over all rows; nothing is sorted or collected.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        tried = sorted({low + (high - low) * i // (TRIED + 1) + 1 for i in range(TRIED + 1)})
        reached = rows.agg(*(F.count_if(value >= t).alias(f"t{i}") for i, t in enumerate(tried))).first()
        enough = [t for t, n in zip(tried, reached, strict=True) if n >= wanted]
        low = max(enough, default=low)
        high = min((t - 1 for t in tried if t > low), default=high)
    return low


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
              seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to the smaller id.
    ``rank`` counts the drawn ones from 1 and is null for all others. ``target``
    is a table with a text column of the same name; without rows all gains
    follow the rarity of a bucket.

    A null text has no features and weight 0. Null ids come last among equal
    scores. Repeated rows are drawn one by one. An empty table gives no rows.
    Ids are integers; other columns are ignored.
    """
    counts = [bucket_counts(table.select(F.col(text_col).alias("text")), buckets) for table in (docs, target)]
    rated = stored(scored(docs, bucket_gains(*counts), seed, id_col, text_col), "scores")
    fit = F.col("n_words") >= min_words
    wanted = rated.where(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rated.select(*columns, unranked)
    cutoff = _highest(rated.where(fit), F.col("score"), wanted)
    above = rated.where(fit & (F.col("score") > cutoff)).count()
    # Inverted, so that the smallest ids reach the threshold first.
    key = F.coalesce("doc_id", F.lit(LAST_ID))
    place = F.bitwise_not(key)
    last = _highest(rated.where(fit & (F.col("score") == cutoff)), place, wanted - above)
    drawn = fit & ((F.col("score") > cutoff) | (F.col("score") == cutoff) & (place >= last))
    ranks = numbered(rated.where(drawn).select(*columns, (-F.col("score")).alias("down"), key.alias("key")),
                     ["down", "key"], "rank")
    # Rows that repeat the last id can be more than there is room for.
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1).cast("long").alias("rank")
    return ranks.select(*columns, rank).unionByName(rated.where(~drawn).select(*columns, unranked))
