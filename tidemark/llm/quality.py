"""Quality classifier that combines a document's own evidence with its site's.

A logistic model reads each text: how it is written, and which telling words it
holds. Its probabilities are averaged per host and
per path of the host, and both averages are shrunk towards their parent: a
path with few documents follows its host, a host with few documents the whole
corpus. The shrunken site rates then shift each document's own evidence.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import set_aside, stored

_LOWER, _UPPER, _DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_SPACE, _PUNCTUATION = b" \t\n\r\x0b\x0c", b".,;:'\"()-?"
_SYMBOLS = bytes(b for b in range(33, 127) if b not in _LOWER + _UPPER + _DIGITS + _PUNCTUATION)
#: Small letters for capitals, and a space for all that is no part of a word.
_WORD_BYTES = bytes(b if b > 127 or b in _LOWER + _DIGITS else b + 32 if b in _UPPER else 32 for b in range(256))


def features(text: str | None) -> list[float]:
    """Shares of capitals, symbols, digits and punctuation, and how varied the words are."""
    raw = (text or "").encode()
    words, size = raw.split(), len(raw) + 1
    shares = [(len(raw) - len(raw.translate(None, kind))) / size for kind in (_UPPER, _SYMBOLS, _DIGITS, _PUNCTUATION)]
    count = len(words) + 1
    repeats = sum(map(bytes.__eq__, words, words[1:])) / count
    return [*(min(s, 0.2) for s in shares), repeats, len(set(words)) / count ** 0.9,
            float(np.log(count)), min(size / count, 20.0)]


def words(text: str | None) -> set[str]:
    """The distinct words of a text, with A-Z in lower case and without punctuation."""
    return set((text or "").encode().translate(_WORD_BYTES).decode().split(" ")) - {""}


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    #: What a text's log odds gain from each telling word it holds.
    telling: dict[str, float]

    def log_odds(self, texts: Iterable[str | None]) -> np.ndarray:
        texts = list(texts)
        rows = np.array([features(t) for t in texts]).reshape(len(texts), len(self.centre))
        held = [sum(self.telling[w] for w in sorted(self.telling.keys() & words(t))) for t in texts]
        return np.c_[np.ones(len(rows)), (rows - self.centre) / self.scale] @ self.weights + held


def fit(rows: np.ndarray, held: np.ndarray, telling: list[str], good: np.ndarray, penalty: float = 0.1,
        steps: int = 25) -> QualityModel:
    """Penalised logistic regression by Newton steps; without rows every text is even odds.

    ``held`` has a column per telling word, 1 where the text holds it.
    """
    width = len(features(""))
    if not len(rows):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), {})
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = np.c_[np.ones(len(rows)), (rows - centre) / scale, held]
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - ridge @ weights
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, slope)
    return QualityModel(centre, scale, weights[:width + 1], dict(zip(telling, weights[width + 1:].tolist(), strict=True)))


def telling_words(rated: DataFrame, most: int, min_docs: int = 20) -> list[str]:
    """The words whose documents differ most from the others in how many are good (chi-squared).

    ``rated`` has the distinct ``words`` of each document and its ``quality``.
    """
    rate = rated.agg(F.avg("quality")).first()[0]
    if rate is None or not 0 < rate < 1:
        return []
    counts = (rated.select(F.explode("words").alias("word"), "quality")
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("quality").alias("good")).where(F.col("n") >= min_docs))
    surprise = (F.col("good") - F.col("n") * rate) ** 2 / F.col("n")
    return [row.word for row in counts.orderBy(surprise.desc(), "word").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_words: int = 50) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a
    null in either are not used. The model knows at most ``max_words`` words.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))

    @F.pandas_udf("features array<double>, words array<string>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"features": [features(t) for t in texts], "words": [sorted(words(t)) for t in texts]})

    # The chosen labels are at most max_rows narrow rows.
    rated = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select(measured("text").alias("of"), "quality").select("of.*", "quality"), "labelled-texts")
    telling = telling_words(rated, max_words)
    known = F.array(*map(F.lit, telling)).cast("array<string>")
    rows = rated.select("features", F.array_intersect("words", known).alias("words"), "quality").toPandas()
    if rows.empty:
        return fit(np.empty((0, 0)), np.empty((0, 0)), [], np.empty(0))
    held = np.array([[word in own for word in telling] for own in map(set, rows["words"])], float).reshape(len(rows), -1)
    return fit(np.stack(rows["features"]), held, telling, rows["quality"].to_numpy(float))


def evidence(model: QualityModel, text: Column) -> Column:
    """The log odds that each text is good, from the text alone."""
    @F.pandas_udf("double")
    def log_odds(texts: pd.Series) -> pd.Series:
        return pd.Series(model.log_odds(texts))

    return log_odds(text)


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _shrunk(groups: DataFrame, parent: str) -> Column:
    """The rate of ``groups`` (``n`` documents of total probability ``good``)
    shrunk towards the column ``parent``.

    The strength of the pull, in documents, comes from how much the groups'
    rates differ beyond what their sizes explain.
    """
    noise = F.col(parent) * (1 - F.col(parent))
    sums = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(parent)) ** 2), F.sum(noise),
                      F.sum(F.col("n") * noise), F.sum("n")).first()
    seen, chance, total, n = (float(x or 0) for x in sums)
    pull = min(1e6, max(1.0, total / max(seen - chance, n * 1e-9, 1e-9) - 1))
    return (F.col("good") + pull * F.col(parent)) / (F.col("n") + pull)


def site_rates(scored: DataFrame) -> DataFrame:
    """``host, path, shift`` from rows of ``host, path, odds``.

    ``shift`` is what a document's log odds gain from its site. Null hosts
    and paths are groups of their own.
    """
    chance = 1 / (1 + F.exp(-F.col("odds")))
    bounded = F.least(F.greatest(chance, F.lit(1e-4)), F.lit(1 - 1e-4))
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(bounded).alias("good")), "paths")
    overall = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                   .withColumn("overall", F.lit(overall)), "hosts")
    known = hosts.select(F.col("host").alias("_host"), _shrunk(hosts, "overall").alias("host_rate"))
    sites = stored(paths.join(known, F.expr("host <=> _host")), "host-rates")
    return stored(sites.select("host", "path", (_log_odds(_shrunk(sites, "host_rate")) - _log_odds(F.lit(overall)))
                               .alias("shift")), "sites")


def with_quality(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang",
                 name: str = "quality", max_rows: int = 20_000) -> DataFrame:
    """``docs`` with the probability that each document is good in ``name``.

    ``path_col`` names the part of the host a document lies in. A null text
    counts as empty. All rows and other columns stay; a column called
    ``name`` is replaced. An empty table gives no rows.
    """
    model = train(docs, labels, max_rows)
    odds = evidence(model, F.col("text"))
    sites = site_rates(docs.select(F.col(host_col).alias("host"), F.col(path_col).alias("path"), odds.alias("odds")))
    aside = set_aside(docs)
    placed = docs.select(*aside.columns, F.col(host_col).alias("own_host"), F.col(path_col).alias("own_path"), odds.alias("odds"))
    rate = 1 / (1 + F.exp(-(F.col("odds") + F.coalesce("shift", F.lit(0.0)))))
    return (placed.join(sites, F.expr("own_host <=> host and own_path <=> path"), "left")
            .select(*aside.back(but=name), rate.alias(name)))
