"""Phrase collocations: words that occur together more often than apart.

A phrase of ``a`` occurrences, cut into a first part of ``l`` and a rest of
``r`` occurrences, scores a * a / (l * r) in millionths; its weakest cut
counts. No phrase that starts with a pair of ``p`` occurrences, the first word
of which has ``f``, can score more than p / f. So pairs are grown best bound
first, and only as far as it takes to settle each language's best scores.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice
from re import compile as pattern
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Characters that end a piece; a phrase never crosses one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A text is split this many bytes at a time, and tokens are counted about this many at a time.
PIECE_BYTES, TOKENS = 1 << 20, 500_000
#: Distinct words, or phrases, that a task counts before it passes them on.
COUNTED = 1 << 20
#: Bits of a filter: 8 MB, whatever the number of phrases in it.
SLOT_BITS = 26
UNKNOWN = "und"

_ONE_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
_BOUNDARY = pattern(rb"[ \t\n\x0b\x0c\r.,;:!?]")
_COUNTS = "lang string, phrase string, n long"


def token_lists(texts: Iterable[str | None], overlap: int) -> Iterator[list[bytes]]:
    """The words of all texts with A-Z in lower case, and ``.`` where a piece ends.

    Every list starts with the last ``overlap`` tokens of the one before, so
    each run of ``overlap + 1`` tokens lies in exactly one list.
    """
    tokens: list[bytes] = []
    for text in texts:
        raw, start = (text or "").encode().lower(), 0
        while start < len(raw):
            cut = _BOUNDARY.search(raw, start + PIECE_BYTES)
            end = cut.start() if cut else len(raw)
            tokens += raw[start:end].translate(_ONE_BREAK).replace(b".", b" . ").split()
            start = end
            if len(tokens) >= TOKENS:
                yield tokens
                tokens = tokens[len(tokens) - overlap:]
        tokens.append(b".")
    yield tokens


def _by_language(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[str, pd.Series]]:
    for frame in frames:
        for lang, rows in frame.groupby("lang", sort=False):
            yield lang, rows["text"]


def _count_words(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of every word; a null phrase stands for all words of a language."""
    found: defaultdict[str, Counter] = defaultdict(Counter)

    def out() -> Iterator[pd.DataFrame]:
        for lang, counts in found.items():
            counts.pop(b".", None)
            yield pd.DataFrame({"lang": lang, "phrase": [None], "n": counts.total()})
            for at in range(0, len(counts), 100_000):
                part = dict(islice(counts.items(), at, at + 100_000))
                yield pd.DataFrame({"lang": lang, "phrase": [w.decode() for w in part], "n": list(part.values())})
        found.clear()

    for lang, texts in _by_language(frames):
        for tokens in token_lists(texts, 0):
            found[lang].update(tokens)
            if sum(map(len, found.values())) >= COUNTED:
                yield from out()
    yield from out()


def _slots(before: np.ndarray | int, checksums: np.ndarray) -> np.ndarray:
    return (before * 31 + checksums) & ((1 << SLOT_BITS) - 1)


def slot(lang: Column, *words: Column) -> Column:
    """The place of a phrase in a filter, the same as ``_slots`` computes."""
    place = F.crc32(lang)
    for word in words:
        place = (place * 31 + F.crc32(word)).bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    return place


def bit_filter(slots: DataFrame) -> np.ndarray:
    """A bit per slot, set where the column ``slot`` names it.

    A phrase in the filter is always found; others may be found by chance.
    """
    at = F.col("slot") + 1
    blocks = slots.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    # At most 2 ** SLOT_BITS bits come to the driver.
    for row in blocks.toLocalIterator():
        start = (row.block - 1) * len(row.bits)
        bits[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7) & 1).astype(bool)


class _Runs:
    """Counts runs of two or three words of one language.

    Words get numbers of 21 bits, so a run is one 64-bit key.
    """

    def __init__(self, lang: str, filters: list[np.ndarray]):
        self.lang, self.filters, self.length = lang, filters, len(filters) + 1
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.numbers[b"."]
        self.checksums = np.zeros(1, np.int64)
        self.keys: list[np.ndarray] = []

    def size(self) -> int:
        return max(len(self.numbers), sum(map(len, self.keys)) // 4)

    def add(self, tokens: list[bytes]) -> None:
        ids = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        fresh = [crc32(word) for word in islice(self.numbers, len(self.checksums), None)]
        self.checksums = np.concatenate([self.checksums, np.array(fresh, np.int64)])
        sums, word = self.checksums[ids], ids > 0
        first = _slots(crc32(self.lang.encode()), sums)
        if self.length == 2:
            word &= _set(self.filters[0], first)
            at = np.flatnonzero(word[:-1] & word[1:])
        else:
            pairs = _slots(first[:-1], sums[1:])
            frequent, grown = (_set(bits, pairs) for bits in self.filters)
            frequent &= word[:-1] & word[1:]
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (grown[:-1] | grown[1:]))
        key = ids[at]
        for i in range(1, self.length):
            key = key << 21 | ids[at + i]
        self.keys.append(key)

    def counts(self) -> Iterator[pd.DataFrame]:
        names = [word.decode() for word in self.numbers]
        keys, n = np.unique(np.concatenate(self.keys), return_counts=True) if self.keys else (np.empty(0, np.int64),) * 2
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            words = [[names[i] for i in (part >> 21 * k & ((1 << 21) - 1)).tolist()] for k in reversed(range(self.length))]
            yield pd.DataFrame({"lang": self.lang, "phrase": list(map(" ".join, zip(*words, strict=True))),
                                "n": n[at:at + 100_000]})


def _count_runs(frames: Iterable[pd.DataFrame], filters: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Occurrences of the runs of ``len(filters) + 1`` words that pass the filters.

    Runs of two need both words in the only filter. Runs of three need both
    pairs in the first filter and at least one of them in the second.
    """
    found: dict[str, _Runs] = {}
    for lang, texts in _by_language(frames):
        for tokens in token_lists(texts, len(filters)):
            found.setdefault(lang, _Runs(lang, filters)).add(tokens)
            if sum(runs.size() for runs in found.values()) >= COUNTED:
                for runs in found.values():
                    yield from runs.counts()
                found = {}
    for runs in found.values():
        yield from runs.counts()


def _score(a: str, first: str, rest: str) -> Column:
    """The score of a cut, exact for up to 10 ** 14 occurrences."""
    a, first, rest = (f"cast({c} as decimal(14,0))" for c in (a, first, rest))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7,0))) div ({first} * {rest})")


def _words(phrase: str, *numbers: int) -> Column:
    return F.concat_ws(" ", *(F.split_part(F.col(phrase), F.lit(" "), F.lit(i)) for i in numbers))


def _pairs(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """All pairs of at least ``min_count`` occurrences, with their score and the
    ``bound`` of whatever starts with them."""
    known = bit_filter(words.select(slot(F.col("lang"), F.col("phrase")).alias("slot")))
    counts = (texts.mapInPandas(lambda frames: _count_runs(frames, [known]), _COUNTS)
              .groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count))
    left, right = (words.select("lang", F.col("phrase").alias(f"w{i}"), F.col("n").alias(part))
                   for i, part in ((1, "l"), (2, "r")))
    return stored(
        counts.withColumns({"w1": _words("phrase", 1), "w2": _words("phrase", 2)})
        .join(left, ["lang", "w1"]).join(right, ["lang", "w2"])
        .select("lang", "phrase", "a", "l", "r", _score("a", "l", "r").alias("score"), _score("a", "a", "l").alias("bound")),
        "pairs")


def _triples(texts: DataFrame, pairs: DataFrame, grown: DataFrame, min_count: int) -> DataFrame:
    """All runs of three words of at least ``min_count`` occurrences that hold a grown pair."""
    def filter_of(phrases: DataFrame) -> np.ndarray:
        return bit_filter(phrases.select(slot(F.col("lang"), _words("phrase", 1), _words("phrase", 2)).alias("slot")))

    filters = [filter_of(pairs), filter_of(grown)]
    counts = (texts.mapInPandas(lambda frames: _count_runs(frames, filters), _COUNTS)
              .groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count))
    start = pairs.select("lang", F.col("phrase").alias("start"), F.col("a").alias("l2"), F.col("l").alias("l1"))
    end = pairs.select("lang", F.col("phrase").alias("end"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    cuts = F.array(*(F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                              F.col(f"r{k}").alias("r")) for k in (1, 2)))
    return stored(
        counts.withColumns({"start": _words("phrase", 1, 2), "end": _words("phrase", 2, 3)})
        .join(start, ["lang", "start"]).join(end, ["lang", "end"])
        .withColumn("cut", F.array_min(cuts))
        .select("lang", "phrase", "start", "end", "a", "cut.l", "cut.r", "cut.score"), "triples")


def _survivors(grown: DataFrame, triples: DataFrame, cover: int) -> DataFrame:
    """Grown pairs that no longer phrase covers, and all runs of three words."""
    longer = (triples.select("lang", F.explode(F.array("start", "end")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (grown.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True))))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    return kept.select(*columns).unionByName(triples.select(*columns))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, cover: int = 50, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    Phrases have two or three words and at least ``min_count`` occurrences. A
    pair goes if a run of three words that holds it has at least ``cover``
    percent of its occurrences. ``l`` and ``r`` belong to the weakest cut, the
    first one on ties; ``n`` is the number of words of the language. Equal
    scores are ranked by ``a``, then by the bytes of the phrase.

    Every round grows the pairs whose bound reaches a level and counts the
    runs of three words that hold one. A language is settled when ``top``
    surviving phrases reach its level, as nothing left ungrown can; otherwise
    its level falls. Null texts are empty, null languages are ``und``, and
    repeated rows count each time. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words = stored(texts.mapInPandas(_count_words, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= min_count) | F.col("phrase").isNull()), "words")
    totals, words = words.where("phrase is null").select("lang", "n"), words.where("phrase is not null")
    pairs = _pairs(texts, words, min_count)
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    settled, wanted = [], 2 * top
    open_pairs, open_texts = pairs, texts
    while True:
        ranked = open_pairs.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") <= wanted)
        levels = stored(ranked.groupBy("lang").agg(
            F.when(F.count("*") == wanted, F.min("score")).otherwise(0).alias("level")), "levels")
        grown = stored(open_pairs.join(levels, "lang").where("bound >= level"), "grown")
        found = stored(_survivors(grown, _triples(open_texts, open_pairs, grown, min_count), cover), "survivors")
        reached = stored(
            levels.join(found.join(levels, "lang").where("score >= level").groupBy("lang").agg(F.count("*").alias("reached")),
                        "lang", "left")
            .select("lang", ((F.col("level") == 0) | (F.coalesce("reached", F.lit(0)) >= top)).alias("done")), "settled")
        settled.append(found.join(reached.where("done"), "lang", "left_semi"))
        rest = reached.where("not done")
        if rest.isEmpty():
            break
        open_pairs, open_texts = (part.join(rest, "lang", "left_semi") for part in (pairs, texts))
        wanted *= 4
    phrases = settled[0]
    for more in settled[1:]:
        phrases = phrases.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
