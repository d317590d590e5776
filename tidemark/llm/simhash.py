"""Near-duplicate documents: SimHash fingerprints compared bit-sliced.

A fingerprint has 64 bits, each decided by the majority of the document's
word-shingle hashes. Documents are linked when their fingerprints differ in
at most ``max_bits`` bits, and every linked group is one component.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import set_aside, stored

BITS = 64
HASH_SEED = 42
#: A text is split into words this many bytes at a time.
PIECE_BYTES = 4 << 20
#: Fingerprints of one bucket that a task compares at once; larger buckets are tiled.
TILE = 4096
#: Comparisons of one fingerprint with one 64-lane word held in memory at once.
SLICE = 1 << 17
_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 hashes of all runs of ``words`` words, repeats included.

    Only A-Z is lower-cased. A text with fewer words gives the hash of its
    whole word sequence, a text without words gives nothing.
    """
    text, start, tail, found = text.lower(), 0, [], False
    while start < len(text):
        cut = _SPACE.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        tokens = tail + text[start:end].split()
        runs = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
        count = max(0, len(tokens) - words + 1)
        if count:
            found = True
            yield np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, count)
        start, tail = end, tokens[max(0, len(tokens) - words + 1):]
    if tail and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)], np.uint64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    # Eight byte-wide counters per machine word: 255 rows cannot overflow one.
    sums = np.add.reduceat(ones, np.arange(0, len(ones), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, words: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; no words give zero."""
    counts, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes((text or "").encode(), words):
        counts += bit_counts(hashes)
        total += len(hashes)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, words: int) -> Column:
    """The fingerprint of a column of texts; a null text counts as empty."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return of_texts(text)


def _beyond(counter: list[np.ndarray], over: np.ndarray, max_bits: int) -> np.ndarray:
    """Lanes whose bit-sliced count exceeds ``max_bits``."""
    more, equal = over.copy(), ~over
    for i in reversed(range(len(counter))):
        if max_bits >> i & 1:
            equal &= counter[i]
        else:
            more |= equal & counter[i]
            equal &= ~counter[i]
    return more


def near_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of one group within ``max_bits`` bits.

    ``group`` is sorted. Each group's fingerprints are stored vertically: one
    64-bit word per bit position holds that bit of 64 fingerprints. A
    fingerprint is compared with a whole word per step; the differences are
    added up by carry-save counters, and words whose 64 lanes all exceed the
    radius are abandoned.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    size = np.diff(np.r_[first, len(group)])
    words = -(-size // 64)
    word_start = np.r_[0, np.cumsum(words)[:-1]]
    place = np.arange(len(group)) - np.repeat(first, size)
    word = np.repeat(word_start, size) + place // 64
    lanes = np.zeros((int(words.sum()), 64), np.uint64)
    lanes[word, place % 64] = prints
    used = np.zeros(lanes.shape, bool)
    used[word, place % 64] = True
    unused = ~np.packbits(used, axis=1, bitorder="little").view(np.uint64).ravel()
    planes = [np.packbits((lanes >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1, bitorder="little")
              .view(np.uint64).ravel() for b in range(BITS)]
    base = np.repeat(first, words) + 64 * (np.arange(len(lanes)) - np.repeat(word_start, words))
    # A fingerprint meets its own word and the later ones of its group.
    meets = np.repeat(word_start + words, size) - word
    ends = np.cumsum(meets)
    for begin in range(0, int(ends[-1]) if len(ends) else 0, SLICE):
        step = np.arange(begin, min(begin + SLICE, int(ends[-1])))
        one = np.searchsorted(ends, step, side="right")
        other = word[one] + step - (ends[one] - meets[one])
        over = unused[other]
        counter = [np.zeros(len(step), np.uint64) for _ in range(max(1, max_bits.bit_length()))]
        for b in range(BITS):
            bit = np.uint64(0) - (prints[one] >> np.uint64(b) & np.uint64(1))
            carry = planes[b][other] ^ bit
            for i, plane in enumerate(counter):
                counter[i], carry = plane ^ carry, plane & carry
            over |= carry
            if b % 8 == 7:
                far = _beyond(counter, over, max_bits)
                alive = far != ~np.uint64(0)
                if not alive.all():
                    one, other, over = one[alive], other[alive], over[alive]
                    counter = [plane[alive] for plane in counter]
        near = ~_beyond(counter, over, max_bits)
        row, lane = np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little").reshape(-1, 64))
        a, b = one[row], base[other[row]] + lane
        yield a[a < b], b[a < b]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees that the pairs connect; ``root`` keeps the least index."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root[:] = root[root]


def _spanning_links(frames: Iterable[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """For rows sorted by bucket: every fingerprint with links, next to the
    first fingerprint it is connected with in its bucket."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints, root = rows["fingerprint"].to_numpy(), np.arange(len(rows))
        for a, b in near_pairs(prints.view(np.uint64), rows["bucket"].to_numpy(), max_bits):
            _join_roots(root, a, b)
        moved = root != np.arange(len(rows))
        return pd.DataFrame({"a": prints[root[moved]], "b": prints[moved]})

    rest = None
    for frame in frames:
        rows = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if rows.empty:
            continue
        cut = int(np.searchsorted(rows["bucket"].to_numpy(), rows["bucket"].iat[-1]))
        rest = rows.iloc[cut:]
        if cut:
            yield links(rows.iloc[:cut])
    if rest is not None and len(rest):
        yield links(rest)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints within ``max_bits``.

    The 64 bits are cut into ``max_bits + 3`` blocks. Two fingerprints within
    the radius agree on at least three blocks, so they meet in the bucket of
    some choice of three. Only buckets shared by several fingerprints are
    compared. A bucket above ``TILE`` fingerprints is dealt into tiles, and
    each pair of tiles is compared on its own, so no task holds a whole
    bucket and no pair is lost. A bucket emits a spanning forest, not all
    its pairs.
    """
    cuts = np.linspace(0, BITS, max_bits + 4).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
    masks = [sum(kept) for kept in combinations(blocks, 3)]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))))
                     for i, m in enumerate(masks)))
    dealt = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = dealt.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64(F.lit(-1), "fingerprint"), tiles)
    buckets = F.when(tiles == 1, F.array("key")).otherwise(F.transform(
        F.sequence(F.lit(0), tiles - 1),
        lambda other: F.xxhash64("key", F.least(own, other.cast("long")), F.greatest(own, other.cast("long")))))
    return (dealt.join(shared, "key").select("fingerprint", F.explode(buckets).alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInPandas(lambda frames: _spanning_links(frames, max_bits), "a long, b long"))


def _rooted(per_doc: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, first_id, root`` for every distinct fingerprint; linked ones share a root."""
    prints = stored(per_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    return stored(prints.join(roots, "fingerprint", "left")
                  .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "rooted")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, itself
    included. Texts that are null, empty or blank have fingerprint zero and
    are linked like any other. Repeated rows are all returned, with equal
    results. Other columns are ignored, and an empty table gives no rows.
    """
    per_doc = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint_of(F.col(text_col), words).alias("fingerprint")),
                     "fingerprints")
    rooted = _rooted(per_doc, max_bits)
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "groups")
    return per_doc.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every near-duplicate group, with all its columns.

    The row with the smallest id stays, nulls last; of rows that share that id,
    one with the smallest text hash. A group is found by the texts alone, so
    different documents under one id, or without any, all stay. Repeated
    rows become one. An empty table gives no rows.
    """
    text_hash = F.xxhash64(F.col(text_col))
    per_doc = stored(docs.select(F.col(id_col).alias("doc_id"), text_hash.alias("text_hash"),
                                 fingerprint_of(F.col(text_col), words).alias("fingerprint")), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    kept = stored(per_doc.join(_rooted(per_doc, max_bits).select("fingerprint", "root"), "fingerprint")
                  .groupBy("root").agg(F.min(place).alias("place"))
                  .select(F.col("place.doc_id").alias("kept_id"), F.col("place.text_hash").alias("kept_hash")), "kept")
    aside = set_aside(docs)
    return (docs.select(*aside.columns, F.col(id_col).alias("own_id"), text_hash.alias("own_hash"))
            .join(kept, F.expr("own_id <=> kept_id and own_hash = kept_hash"), "left_semi")
            .dropDuplicates(["own_id", "own_hash"]).select(*aside.back()))
