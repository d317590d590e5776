"""Boilerplate lines: lines that many pages of the same host repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import set_aside, stored

#: Hashes kept of a text to compare it with others, and how many of them bring texts together.
SKETCH, MEETINGS = 64, 8
#: Texts that share at least this part of their runs of three words are copies.
COPY = 0.8


def _keys(line: Column) -> Column:
    """128 bits that stand for a line without its outer white space; null for a blank one."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b")))


def _sketch(text: Column) -> Column:
    """The least ``SKETCH`` hashes of the text's runs of three words; empty for a text without words."""
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    # The words are bound to a variable, so that they are not split anew for each run.
    runs = F.transform(F.array(words), lambda bound: F.transform(
        bound, lambda word, i: F.hash(word, F.get(bound, i + 1), F.get(bound, i + 2))))
    return F.slice(F.sort_array(F.array_distinct(runs[0])), 1, SKETCH)


def _resemblance(a: Column, b: Column) -> Column:
    """The share of common runs among all runs of two texts, estimated from their sketches."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(least, F.array_intersect(a, b))) / F.size(least)


def copy_groups(pages: DataFrame) -> DataFrame:
    """``page, root`` for the pages that have near copies on their host; copies share a root.

    ``pages`` has ``host``, ``page`` (equal for exact copies on one host) and
    ``sketch``. Pages meet where they share one of their ``MEETINGS`` least
    hashes. Each is compared with one page there, so a large group of copies
    costs no more than its size.
    """
    sketches = stored(pages.dropDuplicates(["page"]).select("host", "page", "sketch"), "sketches")
    met = stored(sketches.select("page", F.explode(F.transform(
        F.slice("sketch", 1, MEETINGS), lambda run: F.xxhash64("host", run))).alias("place")), "meetings")
    first = met.groupBy("place").agg(F.min("page").alias("first"), F.count("*").alias("size")).where("size > 1")
    pairs = met.join(first, "place").where(F.col("page") != F.col("first")).select("page", "first").distinct()
    near = (pairs.join(sketches.select("page", "sketch"), "page")
            .join(sketches.select(F.col("page").alias("first"), F.col("sketch").alias("other")), "first")
            .where(_resemblance(F.col("sketch"), F.col("other")) >= COPY))
    return connected_components(near.select(F.col("page").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "page")


def line_counts(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``host, pages`` and ``host, line, holding``: the pages of every host, and those that hold a line.

    All copies of a page on one host, exact or near, count as one page. Null hosts are one host.
    """
    text = F.col(text_col)
    pages = stored(docs.select(
        F.col(host_col).alias("host"), F.xxhash64(host_col, F.coalesce(text, F.lit(""))).alias("page"), _sketch(text).alias("sketch"),
        F.array_distinct(F.transform(F.split(text, "\n"), _keys)).alias("lines")), "pages")
    grouped = stored(pages.select("host", "page", "lines").join(copy_groups(pages), "page", "left")
                     .select("host", F.coalesce("root", "page").alias("page"), "lines"), "grouped-pages")
    held = grouped.select("host", "page", F.explode("lines").alias("line")).where("line is not null").distinct()
    return (grouped.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages")),
            held.groupBy("host", "line").agg(F.count("*").alias("holding")))


def boilerplate(docs: DataFrame, ratio: float, min_pages: int, host_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """``host, lines``: per host the keys of its boilerplate lines.

    A line is boilerplate if at least ``min_pages`` of the host's pages and
    more than ``ratio`` of them hold it; copies of a page count once. At most
    (lines of an average page) / ``ratio`` lines of a host can pass, so the
    arrays stay small however many pages a host has. Null hosts are one host.
    """
    pages, counts = line_counts(docs, host_col, text_col)
    frequent = stored(counts.where(F.col("holding") >= min_pages), "line-counts")
    return (frequent.join(stored(pages, "host-pages").withColumnRenamed("host", "_host"), F.expr("host <=> _host"))
            .where(F.col("holding") > ratio * F.col("pages")).groupBy("host").agg(F.collect_set("line").alias("lines")))


def without_boilerplate(docs: DataFrame, ratio: float = 0.009, min_pages: int = 3, host_col: str = "source",
                        text_col: str = "text", dropped_col: str | None = None) -> DataFrame:
    """``docs`` with its hosts' boilerplate lines dropped from ``text_col``.

    The order of the other lines, blank ones included, is kept. Every
    document stays, even if nothing is left of its text; a null text stays
    null. ``dropped_col``, if given, gets the number of lines dropped. Other
    columns and repeated rows pass unchanged.
    """
    common = stored(boilerplate(docs, ratio, min_pages, host_col, text_col), "boilerplate")
    aside = set_aside(docs)
    lines = F.split(F.col(aside.names[text_col]), "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("lines", _keys(line)), F.lit(False)))
    result = docs.select(*aside.columns, F.col(host_col).alias("own_host")).join(common, F.expr("own_host <=> host"), "left").withColumn(
        "kept", F.when(F.col("lines").isNotNull(), kept).otherwise(lines))
    dropped = [F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias(dropped_col)] if dropped_col else []
    return result.select(*aside.back(but=dropped_col, **{text_col: F.array_join("kept", "\n")}), *dropped)
