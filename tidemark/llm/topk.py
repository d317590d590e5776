"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors become integer vectors, so scores are exact. Candidates are dealt
into blocks. A block keeps one sorted list per dimension; queries walk all
lists at once from both ends, score each vector when it first appears, and
stop when even a vector at the present depth of every list could not reach
their k-th result. The best results of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Vectors in a candidate block and in a group of queries, on average.
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
#: Queries that walk the lists of a block together.
TOGETHER = 256


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _exact(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer matrix product; in doubles, which are faster, where no sum can pass 2 ** 53."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if most < 2 ** 53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best of each query from columns ``query, row, score``; ties to the smaller row."""
    query, row, score = found
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    start = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.empty(0, np.int64)
    place = np.arange(len(query)) - np.repeat(start, np.diff(np.r_[start, len(query)]))
    return [column[place < k] for column in (query, row, score)]


class SortedLists:
    """Integer vectors, sorted by id, with their order in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> list[np.ndarray]:
        """``query, row, score``: the ``k`` best vectors of each query but its own.

        All queries walk the lists together. A vector that any of them meets
        is scored for all in one product, and a query leaves when its bound
        cannot reach its k-th result.
        """
        rows = len(self.ids)
        seen = np.zeros(rows, bool)
        best = [np.empty(0, np.int64)] * 3
        walking, depth, step = np.arange(len(queries)), 0, max(1, rows // 64)
        while depth < rows and len(walking):
            end = min(rows, depth + step)
            # Positive weights read a list from its top, negative ones from its bottom.
            fresh = np.zeros(rows, bool)
            fresh[self.order[rows - end:rows - depth]] = True
            fresh[self.order[depth:end]] = True
            if not queries.shape[1]:
                fresh[:], end = True, rows
            now = np.flatnonzero(fresh & ~seen)
            seen[now] = True
            if len(now):
                scores = _exact(queries[walking], self.vectors[now].T)
                own = self.ids[now] == own_ids[walking, None]
                # Only scores up to the k-th best of this step can count, the query's own left out.
                least = np.partition(scores, -min(len(now), k + 1), axis=1)[:, -min(len(now), k + 1)]
                if (own.sum(axis=1) > 1).any():
                    least[:] = np.iinfo(np.int64).min
                query, at = np.nonzero((scores >= least[:, None]) & ~own)
                best = _best([np.concatenate(pair) for pair in
                              zip(best, (walking[query], now[at], scores[query, at]), strict=True)], k)
            full = np.bincount(best[0], minlength=len(queries)) == k
            kth = np.full(len(queries), np.iinfo(np.int64).max)
            np.minimum.at(kth, best[0], best[2])
            high, low = self.values[rows - end], self.values[end - 1]
            bound = _exact(np.maximum(queries[walking], 0), high[:, None]) + _exact(np.minimum(queries[walking], 0), low[:, None])
            # An unseen vector with an equal score could still win by its id.
            walking = walking[~full[walking] | (bound[:, 0] >= kth[walking])]
            depth, step = end, step * 2
        return best


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[:len(vector)] = vector
    return matrix


def _search_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    width = int(rows["vector"].map(len).max())
    asked, held = rows[rows["asks"]], rows[~rows["asks"]]
    out = []
    if len(asked) and len(held):
        lists = SortedLists(held["id"].to_numpy(), _matrix(held["vector"], width))
        own, queries = asked["id"].to_numpy(), _matrix(asked["vector"], width)
        for at in range(0, len(own), TOGETHER):
            query, row, score = lists.search(queries[at:at + TOGETHER], own[at:at + TOGETHER], k)
            out.append(pd.DataFrame({"query_id": own[at + query], "vec_id": lists.ids[row], "score": score}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_matches(vectors: DataFrame, asks: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query.

    ``asks`` marks the rows that are queries; every row is a candidate. The
    score is the inner product of the vectors' floored multiples by
    ``scale``, in 64-bit integers; equal scores go to the smaller id. Vectors
    that are null or hold a null or non-finite component take no part, and a
    shorter vector counts as ending in zeros. A row's own id is never its
    match, and vectors of length zero score 0. Rows that share an id should be
    equal: as a query they count once, as candidates they are returned as often
    as they are stored. Other columns are ignored; an empty table gives no rows.
    """
    usable = stored(vectors.select(F.col(id_col).alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"),
                                   scaled(F.col(vector_col), scale).alias("vector"))
                    .where("id is not null and vector is not null"), "vectors")
    sizes = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (max(1, round(n / per)) for n, per in zip(sizes, (BLOCK_ROWS, QUERY_ROWS), strict=True))

    def dealt(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "id", "vector"), F.lit(count)).cast("int")

    # Every group of queries meets every block of candidates once.
    queries = usable.where("asks").dropDuplicates(["id"]).select(
        "id", "vector", "asks", dealt(groups, 1).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    held = usable.select("id", "vector", F.lit(False).alias("asks"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), dealt(blocks, 2).alias("block"))
    found = queries.unionByName(held).groupBy("group", "block").applyInPandas(
        lambda rows: _search_block(rows, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
