"""Document fingerprints (SimHash) as DataFrame operations.

Every term of a text votes on each of 64 bits with the weight of its
occurrences; the sign of the sum is the bit. Fingerprints that differ in few
bits are found through block tables instead of by comparing all pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

BITS = 64
#: Two 32-bit counters share a column: bit b and bit b + 32.
_HALF = 32
_PAIR = (1 << _HALF) | 1
#: Ranges of neighbouring rows per shuffle partition.
RANGES_PER_PARTITION = 16


def terms(text: Column) -> Column:
    """Each word of the lower-cased text with the word after it (null after the last)."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\r\f\v")), r"\s+")
    return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("after"))


def fingerprinted(texts: DataFrame, text_col: str) -> DataFrame:
    """The other columns of ``texts`` with the 64-bit ``fingerprint`` of its text.

    A term that occurs n times weighs n. Votes are added up before the
    shuffle, so a text of any length needs one small counter row. Rows that
    are equal in the other columns are one text. A text without words, and a
    tied bit, give zero.
    """
    keys = [c for c in texts.columns if c != text_col]
    term = texts.select(*keys, F.explode(terms(F.coalesce(F.col(text_col), F.lit("")))).alias("_term"))
    hashed = term.select(*keys, F.when(F.col("_term.word") != "", F.xxhash64("_term")).alias("_hash"))
    counts = hashed.groupBy(*keys).agg(
        F.count("_hash").alias("_terms"),
        *(F.coalesce(F.sum(F.shiftrightunsigned("_hash", b).bitwiseAND(F.lit(_PAIR))), F.lit(0)).alias(f"_votes{b}")
          for b in range(_HALF)))
    bits = F.lit(0).cast("long")
    for b in range(_HALF):
        low = F.col(f"_votes{b}").bitwiseAND(F.lit((1 << _HALF) - 1))
        high = F.shiftrightunsigned(f"_votes{b}", _HALF)
        for votes, place in ((low, b), (high, b + _HALF)):
            value = (1 << place) - (1 << BITS if place == BITS - 1 else 0)
            bits = bits.bitwiseOR(F.when(votes * 2 > F.col("_terms"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return counts.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_counts(queries: DataFrame, prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, near``: for each distinct fingerprint of ``queries``, the
    rows of ``prints`` within ``max_bits`` bits, those that are equal included.

    The bits are cut into ``max_bits + 3`` blocks; a table per choice of three
    blocks is keyed by those blocks alone. Fingerprints within the radius
    agree on at least three blocks, so some table holds both under one key.
    Every candidate's distance is then checked, and a match that several
    tables find is counted in the first of them only.
    """
    edges = [BITS * i // (max_bits + 3) for i in range(max_bits + 4)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(kept) for kept in combinations(blocks, 3)]
    masks = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]

    def tables(df: DataFrame, name: str, *more: str) -> DataFrame:
        keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))
        return df.select(F.col("fingerprint").alias(name), *more, F.posexplode(keys).alias("table", "key"))

    sizes = prints.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    found = tables(queries.select("fingerprint").distinct(), "query").join(tables(sizes, "other", "rows"), ["table", "key"])
    differ = F.col("query").bitwiseXOR(F.col("other"))
    first = F.coalesce(*(F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)))
    return (found.where((F.bit_count(differ) <= max_bits) & (first == F.col("table")))
            .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("rows").alias("near")))


def with_next(docs: DataFrame, order: str, tie: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the next row in descending ``order``;
    the last row is followed by the first. Rows equal in ``order`` follow ``tie``.

    A hash sample of the keys cuts the order into many short ranges. The row
    at a cut also closes the range before it, so every range finds its
    neighbours on its own, no task sees the whole order, and texts are
    shuffled once. Null keys come last.
    """
    spark, key = docs.sparkSession, F.col(order)
    every = docs.count() // (int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_PER_PARTITION)
    sample = docs.select(order).where(F.pmod(F.xxhash64(order), F.lit(max(1, every))) == 0).distinct().collect()
    largest = docs.agg(F.max(order)).first()[0]
    cuts = sorted({largest or 0, *(row[0] for row in sample)} - {None}, reverse=True)
    # The range of a key starts at the smallest cut not below it: a search among every step-th cut, then between two.
    step = max(1, round(len(cuts) ** 0.5))
    coarse, fine = (F.split(F.lit(",".join(map(str, some))), ",").cast("array<long>") for some in (cuts[::step], cuts))
    block = F.size(F.filter(coarse, lambda cut: cut >= key)) - 1
    inside = F.size(F.filter(F.slice(fine, block * step + 1, F.lit(step)), lambda cut: cut >= key)) - 1
    own = F.when(key.isNull(), F.lit(len(cuts) - 1)).otherwise(block * step + inside)
    ranged = docs.withColumn("_range", own).withColumn("_part", F.explode(F.when(
        F.element_at(fine, F.col("_range") + 1) == key,
        F.array(F.struct(F.lit(False).alias("closes"), F.col("_range").alias("range")),
                F.struct(F.lit(True).alias("closes"), F.pmod(F.col("_range") - 1, F.lit(len(cuts))).alias("range"))),
    ).otherwise(F.array(F.struct(F.lit(False).alias("closes"), F.col("_range").alias("range"))))))
    along = Window.partitionBy("_part.range").orderBy("_part.closes", F.desc_nulls_last(order), tie)
    return (ranged.select("*", *(F.lead(c).over(along).alias(f"next_{c}") for c in columns))
            .where("not _part.closes").drop("_range", "_part"))


def edit_report(docs: DataFrame, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited copy from another document.

    The edited text has its last third of characters replaced by the first
    characters of the next document in descending id. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint`` (16 hex
    digits), ``near_edited`` and ``near_next`` (share of equal bits with the
    edited text and with the next document), and ``near_documents``: for ids
    divisible by 50, the documents whose fingerprint lies within
    ``max_bits``, itself included; null for the others.

    A null text counts as empty. Rows equal in id and text are one document
    for the report. A single document is its own next. An empty table gives
    no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    size = F.length("text").cast("long")
    moved = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size.cast("int") - moved), F.substring("next_text", F.lit(1), moved))
    both = (with_next(whole, "doc_id", "text_hash", ["text"])
            .select("doc_id", "text_hash", size.alias("n_chars"), "text", edited.alias("edited"))
            .withColumn("edited_sha256", F.sha2("edited", 256))
            .select("doc_id", "text_hash", "n_chars", "edited_sha256", F.posexplode(F.array("text", "edited"))
                    .alias("version", "text")))
    report = stored(
        fingerprinted(both, "text").groupBy("doc_id", "text_hash", "n_chars", "edited_sha256")
        .agg(*(F.max(F.when(F.col("version") == i, F.col("fingerprint"))).alias(name)
               for i, name in enumerate(("fingerprint", "edited_fingerprint")))), "fingerprints")
    asked = F.pmod("doc_id", F.lit(50)) == 0
    near = stored(near_counts(report.where(asked), report, max_bits), "near-counts")
    digits = {c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c) for c in ("fingerprint", "edited_fingerprint")}
    return (with_next(report, "doc_id", "text_hash", ["fingerprint"]).join(near, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", *digits.values(),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    F.when(asked, F.col("near")).alias("near_documents")))
