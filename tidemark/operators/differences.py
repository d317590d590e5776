"""Exact differences between two tables with the same columns, and their minimal keys."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_workspace

#: Column sets whose distinct values one job counts.
SETS_PER_JOB = 16
#: One in so many hashes is compared first.
SLICES = 64
#: Values that one task compares.
ROWS_PER_TASK = 1_000_000


def _digests(df: DataFrame, part: Column) -> DataFrame:
    """Per part, a digest of its rows that does not depend on their order."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    row, other = F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)
    # Sums, unlike an exclusive or, also tell repeated rows apart.
    return df.groupBy(part.alias("part")).agg(F.struct(
        F.count("*").alias("n"), F.sum(row.cast("decimal(20,0)")).alias("a"), F.sum(other.cast("decimal(20,0)")).alias("b")).alias("digest"))


def changed_parts(before: DataFrame, after: DataFrame, part: Column) -> list:
    """The values of ``part`` whose rows differ between the two tables."""
    old, new = _digests(before, part), _digests(after, part).withColumnRenamed("part", "now").withColumnRenamed("digest", "latest")
    differ = old.join(new, F.expr("part <=> now"), "full").where("not digest <=> latest")
    return [row[0] for row in differ.select(F.coalesce("part", "now")).collect()]


def changed_rows(before: DataFrame, after: DataFrame, part: Column) -> DataFrame:
    """Every distinct row whose number of copies differs, with ``n_before`` and ``n_after``.

    ``part`` cuts both tables into a bounded number of parts, such as months.
    Parts with equal digests are left out, so only changed ones are shuffled;
    if the tables are partitioned by it, only those are read again. Nulls are
    equal to each other, as are NaNs.
    """
    parts = changed_parts(before, after, part)
    chosen = part.isin([p for p in parts if p is not None])
    chosen = F.coalesce(chosen, F.lit(None in parts))
    marked = [df.where(chosen).select(*before.columns, F.lit(side).alias("is_after")) for df, side in ((before, 0), (after, 1))]
    counts = marked[0].unionByName(marked[1]).groupBy(*before.columns).agg(
        F.sum(1 - F.col("is_after")).cast("long").alias("n_before"), F.sum("is_after").cast("long").alias("n_after"))
    return counts.where("n_before <> n_after")


def _long(df: DataFrame, name: str) -> bool:
    """Whether a column can hold long values: texts, bytes and anything nested."""
    return df.schema[name].dataType.typeName() in ("string", "varchar", "char", "binary", "array", "struct", "variant")


def _mark(df: DataFrame, name: str) -> Column:
    """128 bits that stand for a long value, other values as they are; nulls, also inside arrays, differ from every value."""
    column = F.col(f"`{name}`")
    if not _long(df, name):
        return column
    values = [column.isNull(), column]
    if df.schema[name].dataType.typeName() == "array":
        values = [column.isNull(), F.size(column), F.transform(column, lambda x: F.struct(x.isNull(), x))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _hash(columns: Iterable[str], salt: int = 0) -> Column:
    """64 bits that stand for a row's values in some columns of marks."""
    return F.xxhash64(F.lit(salt), *(part for c in columns for part in (F.col(c).isNull(), F.col(c))))


def _clashing(rows: DataFrame, sets: list[tuple[str, ...]]) -> set[int]:
    """Which sets surely are no keys: different rows agree in them.

    Only a share of the rows is compared per set: those whose values in the
    set fall into a slice of all hashes, which shows even few repeats, and a
    slice of the rows themselves, which shows sets with few values.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("i"), _hash(s).alias("a")) for i, s in enumerate(sets)))
    found = (rows.withColumn("row", _hash(rows.columns)).select("row", F.explode(pairs).alias("m"))
             .where((F.pmod("m.a", F.lit(SLICES)) == 0) | (F.pmod("row", F.lit(SLICES)) == 0)).groupBy("m.i", "m.a")
             .agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least <> most"))
    return {r.i for r in found.select("i").distinct().collect()}


def _distinct(rows: DataFrame, hashes: list[Column], n: int) -> dict[int, int]:
    """The number of different values of every hash.

    Nearly all values differ, so they are dealt out before they are compared,
    to enough tasks to keep them in memory.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("i"), a.alias("a")) for i, a in enumerate(hashes)))
    dealt = rows.select(F.explode(pairs).alias("m")).select("m.*").repartition(1 + n * len(hashes) // ROWS_PER_TASK, "i", "a")
    return {r.i: r.n for r in dealt.distinct().groupBy("i").agg(F.count("*").alias("n")).collect()}


def minimal_keys(df: DataFrame) -> tuple[list[tuple[str, ...]], int]:
    """All minimal sets of columns that identify a row, and the number of repeated rows.

    Exact repeats count as one row: a set is a key if it has as many
    different values as the table has different rows. Long values are hashed
    once, so long texts are read a single time. Sets are then tried level by
    level. A set that holds a key already found is skipped. Most others fail
    on a small share of the rows, and only the rest are counted over the whole table. A table with
    fewer than two rows has no keys.
    """
    path = new_workspace(df.sparkSession, "key-search")
    marks = {name: f"c{i}" for i, name in enumerate(df.columns)}
    df.select(*(_mark(df, name).alias(mark) for name, mark in marks.items())).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    total = rows.count()
    whole = F.struct(_hash(marks.values()), _hash(marks.values(), 1))
    n = _distinct(rows, [whole], total).get(0, 0)
    keys: list[tuple[str, ...]] = []
    for size in range(1, len(marks) if n > 1 else 1):
        sets = [s for s in combinations(marks, size) if not any(set(key) <= set(s) for key in keys)]
        if not sets:
            break
        clashing = _clashing(rows, [tuple(marks[c] for c in s) for s in sets])
        left = [s for i, s in enumerate(sets) if i not in clashing]
        found = set()
        # Very few values share a hash by chance. That hides a key, so near misses are counted by a second hash.
        chance = 3 + n * n // 2**62
        for salt in (0, 1):
            near = set()
            for at in range(0, len(left), SETS_PER_JOB):
                part = left[at:at + SETS_PER_JOB]
                counts = _distinct(rows, [_hash((marks[c] for c in s), salt) for s in part], n)
                found |= {s for i, s in enumerate(part) if counts[i] == n}
                near |= {s for i, s in enumerate(part) if n - chance <= counts[i] < n}
            left = [s for s in left if s in near]
        keys += [s for s in sets if s in found]
    if n > 1 and not keys:
        keys.append(tuple(marks))
    return keys, total - n
