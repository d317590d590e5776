"""Byte-level BPE: texts to token ids and back.

Distinct pieces of a batch are merged together. A rank queue holds, for each
merge rank, the linked-list positions where that merge applies; a
hierarchical bitmap finds the next rank that has any. A merge only touches
its neighbours, so the cost of a very long piece grows with its length and
not with its square.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The published split pattern of this family of vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts that are encoded together, in characters.
GROUP_CHARS = 3_000_000
#: Chunks of text whose ids a task remembers, about 50 MB.
KNOWN_CHUNKS = 250_000
_SPLIT = regex.compile(SPLIT_PATTERN)
#: A space that belongs to a longer run of white space, not to the word after it.
_RUN = regex.compile(r"\s (?:\s|\Z)")


class Vocabulary:
    """Token bytes by rank, and the rank that each pair of tokens merges to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values(), default=-1) + 1
        self.width = self.none + 1
        pairs = {}
        #: Tokens that can take part in a merge of lower rank than their own.
        self.early = np.zeros(self.width, bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
                    self.early[[x for x in (left, right) if x > rank]] = True
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[key] for key in self.pairs.tolist()], np.int32)
        self.single = np.array([ranks.get(bytes([b]), self.none) for b in range(256)], np.int32)

    @classmethod
    def from_rows(cls, lines: list[str]) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        return cls({base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``none`` where the two do not merge."""
        if not len(self.pairs):
            return np.full(len(left), self.none, np.int32)
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], np.int32(self.none))


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """A rank file from a local path of the calling process, or any path Spark reads."""
    try:
        with open(path, encoding="ascii") as lines:
            return Vocabulary.from_rows(lines.readlines())
    except FileNotFoundError:
        return Vocabulary.from_rows([row.value for row in spark.read.text(path).collect()])


class RankQueue:
    """Positions by rank; the lowest rank that has any comes first.

    Level 0 of the bitmap has a bit per rank, every further level a bit per
    64-bit word of the level below, up to a single word.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * (-(-max(1, ranks) // 64))]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * (-(-len(self.levels[-1]) // 64)))

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, lo, hi in zip(ranks[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)],
                                strict=True):
            if rank in self.buckets:
                self.buckets[rank].append(positions[lo:hi])
                continue
            self.buckets[rank] = [positions[lo:hi]]
            for level in self.levels:
                level[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank with all its positions, in order and once each."""
        if not self.buckets:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        found = self.buckets.pop(rank)
        at = np.sort(found[0] if len(found) == 1 else np.concatenate(found))
        return rank, at[np.r_[True, at[1:] != at[:-1]]]


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and how many each piece has.

    The pieces lie in one linked list with a separator before and after each.
    All positions of the lowest rank merge at once; a position whose pair has
    changed since it was queued is stale and skipped. In overlapping runs
    every second pair merges, as from left to right. Where the new token
    could merge again at a lower rank, only the leftmost pair of each piece
    merges and the others go back to the queue.
    """
    none, sizes = vocabulary.none, np.array([len(p) for p in pieces], np.int64)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    total = len(piece) + len(pieces) + 1
    symbol = np.full(total, none, np.int32)
    owner = np.zeros(total, np.int32)
    place = np.arange(len(piece)) + piece + 1
    symbol[place] = vocabulary.single[np.frombuffer(b"".join(pieces), np.uint8)]
    owner[place] = piece
    after, before = np.arange(1, total + 1, dtype=np.int32), np.arange(-1, total - 1, dtype=np.int32)
    rank = np.full(total, none, np.int32)
    rank[:-1] = vocabulary.pair_ranks(symbol[:-1], symbol[1:])
    queue = RankQueue(none)
    ready = np.flatnonzero(rank < none).astype(np.int32)
    if len(ready):
        queue.add(rank[ready], ready)
    while (lowest := queue.pop()) is not None:
        new, at = lowest
        at = at[rank[at] == new]
        if len(at) > 1 and vocabulary.early[new]:
            first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
            if not first.all():
                queue.add(np.full(int((~first).sum()), new), at[~first])
                at = at[first]
        elif len(at) > 1 and (follows := after[at[:-1]] == at[1:]).any():
            index = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.r_[True, ~follows], index, 0))
            at = at[(index - start) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbol[at], symbol[gone], rank[gone] = new, none, none
        after[at] = after[gone]
        before[after[at]] = at
        touched = np.concatenate([at, before[at]])
        rank[touched] = now = vocabulary.pair_ranks(symbol[touched], symbol[after[touched]])
        if (live := now < none).any():
            queue.add(now[live], touched[live])
    kept = symbol < none
    return symbol[kept], np.bincount(owner[kept], minlength=len(pieces))


def _gather(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``picks`` of ``values`` one after the other, and where each ends.

    Run i of ``values`` lies between ``ends[i]`` and ``ends[i + 1]``.
    """
    start = ends[picks]
    taken = np.cumsum(ends[picks + 1] - start)
    before = np.r_[0, taken]
    return values[np.arange(before[-1]) + np.repeat(start - before[:-1], np.diff(before))], before


def _encode_pieces(vocabulary: Vocabulary, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in a row and their sizes; a piece that is a token needs no merging."""
    raw = [p.encode() for p in pieces]
    whole = np.array([vocabulary.ranks.get(p, -1) for p in raw], np.int64)
    merged, sizes = merge_pieces(vocabulary, [p for p, rank in zip(raw, whole.tolist(), strict=True) if rank < 0])
    runs = np.ones(len(raw), np.int64)
    runs[whole < 0] = sizes
    ids = np.repeat(whole, runs)
    ids[np.repeat(whole < 0, runs)] = merged
    return ids, runs


class Encoder:
    """Encodes texts group by group and remembers what it has merged.

    A text is first cut at its single spaces, where a piece always begins.
    Equal chunks are split into pieces once and equal pieces merged once, also
    across groups, until ``KNOWN_CHUNKS`` are known and all are forgotten.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        number = count()
        #: Chunks by number: as they stand, and without the space before them.
        self.plain, self.spaced = defaultdict(number.__next__), defaultdict(number.__next__)
        #: The ids of chunk i lie between ``ends[i]`` and ``ends[i + 1]``.
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, plain: int, spaced: int) -> None:
        """Merge the chunks that came after the first ``plain`` and ``spaced`` ones."""
        known = plain + spaced
        names = [""] * (len(self.plain) + len(self.spaced) - known)
        for chunks, before, space in ((self.plain, plain, ""), (self.spaced, spaced, " ")):
            for name, at in islice(chunks.items(), before, None):
                names[at - known] = space + name
        pieces = defaultdict(count().__next__)
        split = [_SPLIT.findall(name) for name in names]
        flat = np.fromiter(map(pieces.__getitem__, chain.from_iterable(split)), np.int64)
        ids, sizes = _encode_pieces(self.vocabulary, list(pieces))
        ids, ends = _gather(ids.astype(np.int32), np.r_[0, np.cumsum(sizes)], flat)
        ends = ends[np.cumsum([len(found) for found in split], dtype=np.int64)]
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + ends])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.ends) > KNOWN_CHUNKS:
            self._forget()
        plain, spaced = len(self.plain), len(self.spaced)
        chunks = []
        for text in texts:
            if _RUN.search(text):
                chunks.append(np.fromiter(map(self.plain.__getitem__, _SPLIT.findall(text)), np.int64))
            else:
                first, *rest = text.split(" ")
                chunks.append(np.fromiter(chain((self.plain[first],), map(self.spaced.__getitem__, rest)), np.int64, len(rest) + 1))
        if len(self.plain) + len(self.spaced) > plain + spaced:
            self._learn(plain, spaced)
        return [_gather(self.ids, self.ends, picks)[0] for picks in chunks]


def _groups(batches: Iterable[pd.Series]) -> Iterator[list[str]]:
    """Neighbouring texts that are encoded together; a null counts as empty."""
    group, size = [], 0
    for text in chain.from_iterable(batches):
        group.append(text or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def token_ids(vocabulary: Vocabulary, text: Column) -> Column:
    """``text`` as ``array<int>`` of token ids; a null or empty text has none."""
    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary)
        for texts in _groups(batches):
            yield pd.Series(encoder.encode(texts), dtype=object)

    return encode(text)


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray | None) -> bytes:
    """The bytes that ``ids`` stand for; null ids give no bytes, an unknown id an error."""
    return b"" if ids is None else b"".join(map(vocabulary.tokens.__getitem__, ids.tolist()))


def token_bytes(vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that a column of token ids stands for."""
    @F.pandas_udf("binary")
    def decode(batch: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(vocabulary, x) for x in batch], dtype=object)

    return decode(ids)


def round_trip(vocabulary: Vocabulary, text: Column) -> Column:
    """``token_ids`` of each text and the bytes ``decoded`` from them, in one pass over the texts.

    A null or empty text gives no ids and no bytes; every row counts for itself.
    """
    @F.pandas_udf("token_ids array<int>, decoded binary")
    def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for texts in _groups(batches):
            ids = encoder.encode(texts)
            yield pd.DataFrame({"token_ids": ids, "decoded": [decode_ids(vocabulary, x) for x in ids]})

    return there_and_back(text)


def encoded(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``.

    A null or empty text has none. A column of that name is replaced; all
    others and repeated rows stay. An empty table gives no rows.
    """
    return docs.withColumn(ids_col, token_ids(vocabulary, F.col(text_col)))
