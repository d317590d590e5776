"""Scores texts with a log-bilinear neural language model.

Words are counted over the whole training part of the corpus. The commonest
words, more of them in larger corpora, are classes of their own; all others
share classes by their ending. The neural model predicts the class of a word
from the classes of the two words before it; within a shared class a word has
its smoothed share of the class's count. Both steps are normalised, so the
probabilities of all words that can follow add up to one.

The model learns from every training text, on the partitions that hold them:
in each turn all partitions start from the same parameters, learn from their
own texts, and the results are averaged by the tokens behind them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Class 0 ends a text; then follow the shared classes and the words of their own.
SHARED = 48
#: Numbers in a class's vector.
SIZE = 24
#: Words whose counts every task knows; the counts of all others are joined.
KNOWN_WORDS = 1 << 17
#: Distinct words counted in a task before they are passed on.
COUNTED = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shared_class(word: bytes) -> int:
    return 1 + crc32(word[-3:]) % SHARED


def own_words(tokens: int) -> int:
    """How many words get a class of their own: 268 for 4 million tokens, 1600
    for 5 billion. Every task holds a number for each pair of classes, so that
    table grows with the square root of the corpus."""
    return round(6 * tokens ** 0.25)


def _count_words(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def out(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "class": list(map(shared_class, counts)), "n": list(counts.values())})

    counts: Counter = Counter()
    for frame in frames:
        for text in frame["text"]:
            counts.update(words_of(text))
            if len(counts) >= COUNTED:
                yield out(counts)
                counts = Counter()
    yield out(counts)


@dataclass(frozen=True)
class Vocabulary:
    """The known words with their classes and log10(count + 1); position -1 stands for any other word."""
    known: dict[bytes, int]
    classes: np.ndarray
    logs: np.ndarray
    end_log: float

    def read(self, text: str | None) -> dict:
        """A text's classes and sums over its known words, and its other words with their counts."""
        words = words_of(text)
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        classes, logs, other = self.classes[at], self.logs[at], at < 0
        rest = list(compress(words, other.tolist()))
        classes[other] = list(map(shared_class, rest))
        counts = Counter(rest)
        return {"n_tokens": len(words) + 1, "n_known": len(words) - len(rest) + (self.end_log > 0),
                "logs": float(logs.sum()) + self.end_log, "shared_logs": float(logs[classes <= SHARED].sum()),
                "classes": np.r_[classes, 0].astype(np.uint16).tobytes(),
                "words": list(counts), "times": list(counts.values())}


def _tokens(texts: Iterable[bytes]) -> np.ndarray:
    """Rows of the class two before each token, the one before it and its own; a text starts after two ends."""
    parts = [np.frombuffer(text, np.uint16) for text in texts]
    return np.concatenate([np.stack([np.r_[0, 0, c][:-2], np.r_[0, c][:-1], c]) for c in parts], axis=1).astype(np.int64)


def _parts(flat: np.ndarray) -> tuple[np.ndarray, ...]:
    """A model's context and target vectors, the matrices of the far and the near context word, and the biases."""
    classes = (len(flat) - 2 * SIZE * SIZE) // (2 * SIZE + 1)
    context, target, far, near, bias = np.split(flat, np.cumsum([classes * SIZE] * 2 + [SIZE * SIZE] * 2))
    return context.reshape(-1, SIZE), target.reshape(-1, SIZE), far.reshape(SIZE, SIZE), near.reshape(SIZE, SIZE), bias


def first_model(share: np.ndarray, seed: int = 5) -> np.ndarray:
    """Small random vectors, and biases that give each class its share of all tokens."""
    vectors = np.random.default_rng(seed).normal(0, 0.3, 2 * len(share) * SIZE)
    return np.r_[vectors, 0.5 * np.eye(SIZE).ravel(), np.eye(SIZE).ravel(), np.log(share)].astype(np.float32)


def _sums(classes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of each class."""
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    found = classes.take(order)
    starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    out = np.zeros((count, rows.shape[1]), rows.dtype)
    out[found[starts]] = np.add.reduceat(rows.take(order, axis=0), starts, axis=0)
    return out


class Learner:
    """Learns by noise-contrastive estimation, with steps scaled per parameter.

    The model predicts a vector from the two context words, each through a
    matrix of its position, and scores a class by its inner product with that
    vector plus a bias. It learns to tell the tokens that follow from classes
    drawn by frequency.
    """

    def __init__(self, flat: np.ndarray, share: np.ndarray, rate: float, seed: int, noise: int = 24):
        self.flat, self.share, self.rate, self.noise = flat.copy(), share, rate, noise
        self.draw = np.random.default_rng(seed)
        self.odds = np.log(noise * share).astype(np.float32)
        self.mean, self.square, self.steps = np.zeros_like(flat), np.zeros_like(flat), 0

    def learn(self, tokens: np.ndarray, batch: int = 2048) -> None:
        tokens = tokens[:, self.draw.permutation(tokens.shape[1])]
        for start in range(0, tokens.shape[1], batch):
            self._step(*tokens[:, start:start + batch])

    def _step(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> None:
        context, target, by_far, by_near, bias = _parts(self.flat)
        count = len(bias)
        false = self.draw.choice(count, self.noise, p=self.share)
        r_word, r_false = target.take(word, axis=0), target[false]
        predicted = (context @ by_far).take(far, axis=0) + (context @ by_near).take(near, axis=0)
        true_score = np.einsum("ij,ij->i", predicted, r_word) + (bias - self.odds).take(word)
        false_score = predicted @ r_false.T + (bias - self.odds)[false]
        # How wrong each guess is: the chance that a true token is taken for noise, and the other way round.
        up = 0.5 - 0.5 * np.tanh(0.5 * true_score)
        down = -0.5 - 0.5 * np.tanh(0.5 * false_score)
        slope = np.zeros_like(self.flat)
        to_context, to_target, to_far, to_near, to_bias = _parts(slope)
        to_predicted = up[:, None] * r_word + down @ r_false
        to_target += _sums(word, up[:, None] * predicted, count)
        np.add.at(to_target, false, down.T @ predicted)
        to_bias += np.bincount(word, up, count) + np.bincount(false, down.sum(axis=0), count)
        after_far, after_near = _sums(far, to_predicted, count), _sums(near, to_predicted, count)
        to_context += after_far @ by_far.T + after_near @ by_near.T
        to_far += context.T @ after_far
        to_near += context.T @ after_near
        slope /= len(word)
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        scale = np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-7
        self.flat += self.rate / (1 - 0.9 ** self.steps) * self.mean / scale


#: The turns of the training: the last sixteenth of the texts that a turn learns from, and its rate.
TURNS = ((1, 0.01), (3, 0.005), (7, 0.003), (16, 0.001))


def trained(texts: DataFrame, share: np.ndarray, tokens: int, least: int = 20_000_000, most_passes: int = 20) -> np.ndarray:
    """The model learned from the ``classes`` of all ``texts``, each in one of the turns.

    Corpora of fewer than ``least`` tokens are gone through several times, at
    most ``most_passes``. Only the sums of the parameters reach the driver.
    """
    flat = first_model(share)
    passes = min(max(1, -(-least // max(tokens, 1))), most_passes)
    slot, before = F.pmod(F.xxhash64("row"), F.lit(16)), 0
    for last, rate in TURNS:
        def learn(frames: Iterable[pd.DataFrame], flat=flat, rate=rate, last=last) -> Iterator[pd.DataFrame]:
            learner, seen = Learner(flat, share, rate, seed=last), 0
            for frame in frames:
                if len(frame):
                    found = _tokens(frame["classes"])
                    seen += found.shape[1]
                    for _ in range(passes):
                        learner.learn(found)
            if seen:
                yield pd.DataFrame({"at": np.arange(len(flat) + 1), "total": np.r_[learner.flat.astype(float), 1.0] * seen})

        sums = (texts.where((slot >= before) & (slot < last)).select("classes").mapInPandas(learn, "at int, total double")
                .groupBy("at").agg(F.sum("total").alias("total")).toArrow().sort_by("at")["total"].to_numpy())
        if len(sums):
            flat = (sums[:-1] / sums[-1]).astype(np.float32)
        before = last
    return flat


def normalisers(flat: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The log of the summed odds of all classes after each of the classes ``far`` and every class near."""
    context, target, by_far, by_near, bias = _parts(flat)
    near = context @ by_near
    rows = []
    for vector in context[far] @ by_far:
        scores = (vector + near) @ target.T + bias
        top = scores.max(axis=1)
        rows.append(top + np.log(np.exp(scores - top[:, None]).sum(axis=1)))
    return np.array(rows, np.float32)


def log_odds(flat: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Every token's score before it is normalised."""
    context, target, by_far, by_near, bias = _parts(flat)
    far, near, word = tokens
    return np.einsum("ij,ij->i", (context @ by_far)[far] + (context @ by_near)[near], target[word]) + bias[word]


def _commonest(vocabulary: DataFrame, most: int = KNOWN_WORDS) -> pa.Table:
    """The words above the lowest count that at most ``most`` words exceed, commonest first.

    Counts are compared in steps of a sixteenth of a power of two, so that a
    short histogram finds the limit and only words above it are gathered.
    """
    level = F.floor(16 * F.log2("n"))
    limit, total = 0, 0
    for row in sorted(vocabulary.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            limit = row.level + 1
            break
    return vocabulary.where(level >= limit).toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def scored(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text's log10 probability, learned from the rows not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. A text's tokens are its words and one end. ``base_score`` is the
    add-one unigram score, ``score`` the neural model's. ``n_known`` counts
    tokens seen in training, ``train_tokens`` all tokens there. A null text
    counts as empty. Repeated rows are scored one by one. An empty table
    gives no rows, and without training rows every token is equally new.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_col).alias("text"))
    learned_from = texts.where("not held_out")
    vocabulary = stored(learned_from.select("text").mapInPandas(_count_words, "word binary, class int, n long")
                        .groupBy("word", "class").agg(F.sum("n").alias("n")), "word-counts")
    ends = learned_from.count()
    by_class = {row["class"]: row for row in vocabulary.groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("types")).collect()}
    tokens, types = (sum(row[i] for row in by_class.values()) for i in ("n", "types"))
    tokens, types = tokens + ends, types + (ends > 0)
    top = _commonest(vocabulary)
    words, counts, endings = top["word"].to_pylist(), top["n"].to_numpy(), top["class"].to_numpy()
    own = min(own_words(tokens), len(words))
    totals = np.ones(1 + SHARED + own)  # of a class: its tokens, and one more for every word in it and for a new one
    totals[0] = ends + 1
    for of, row in by_class.items():
        totals[of] += row.n + row.types
    np.subtract.at(totals, endings[:own], counts[:own] + 1)
    totals[1 + SHARED:] = counts[:own] + 1
    classes = np.r_[1 + SHARED + np.arange(own), endings[own:], 0].astype(np.int64)
    known = Vocabulary({w: i for i, w in enumerate(words)}, classes, np.r_[np.log10(counts + 1.0), 0.0],
                       float(np.log10(ends + 1)))

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.concat([frame[["doc_id", "held_out"]].reset_index(drop=True),
                                 pd.DataFrame([known.read(text) for text in frame["text"]])], axis=1)

    types_of = dict(texts.dtypes)
    read_texts = stored(texts.mapInPandas(
        read, f"doc_id {types_of['doc_id']}, held_out boolean, n_tokens long, n_known long, logs double, "
              "shared_logs double, classes binary, words array<binary>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "read-texts")

    # Words outside the known ones are rare in training, so no join key is hot.
    rare = (read_texts.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
            .join(vocabulary.select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    flat = trained(read_texts.where("not held_out"), totals / totals.sum(), tokens)

    def normalise(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for far in frame["id"]:
                yield pd.DataFrame({"far": [far], "logs": [normalisers(flat, np.array([far])).tobytes()]})

    spread = docs.sparkSession.range(len(totals)).mapInPandas(normalise, "far long, logs binary").toArrow().sort_by("far")
    after = np.frombuffer(b"".join(spread["logs"].to_pylist()), np.float32).reshape(len(totals), -1)
    within = np.log10(totals)  # a word's share of its class is taken only where classes are shared
    within[0] = within[1 + SHARED:] = 0

    @F.pandas_udf("double")
    def class_score(batch: pd.Series) -> pd.Series:
        def score(text: bytes) -> float:
            far, near, word = found = _tokens([text])
            return float((log_odds(flat, found) - after[far, near]).sum(dtype=float) / np.log(10) - within[word].sum())

        return pd.Series([score(text) for text in batch], dtype=float)

    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return (read_texts.drop("words", "times").withColumn("class_score", class_score("classes")).join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") + rare_logs - F.col("n_tokens") * float(np.log10(tokens + types + 1))).alias("base_score"),
                    (F.col("class_score") + F.col("shared_logs") + rare_logs).alias("score")))
