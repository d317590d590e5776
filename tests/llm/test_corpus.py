"""Shuffles, shards, search, language model and mixing on small built rows."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language_model, mixing, permutation, token_shards, topk


def test_permutation_is_a_bijection(spark):
    for count in (1, 2, 3, 5, 11, 97, 1000):
        numbers = spark.range(count).select(permutation.permuted(F.col("id"), count, seed=4).alias("to"))
        assert sorted(r.to for r in numbers.collect()) == list(range(count))


def test_shards_are_even_and_gapless(spark):
    docs = [(i, "é" * (i % 5)) for i in range(50)] + [(7, "same")] * 30 + [(None, None)]
    found = permutation.sharded(spark.createDataFrame(docs, "doc_id long, text string"), shards=8).collect()
    slots = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(found) == 81 and set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) and len(s) in (10, 11) for s in slots.values())
    assert next(r.size for r in found if r.doc_id == 4) == 9
    assert permutation.sharded(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_token_shards_hold_every_document_once(spark, tmp_path):
    texts = [f"text {i} " * (i % 40) for i in range(200)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).cache()
    target = f"file://{tmp_path}/shards"
    index = token_shards.write_shards(docs, target, token_shards.byte_ids(F.col("text")), length=64, per_shard=50).collect()
    sequences = list(token_shards.read_sequences(target, length=64, per_shard=50))
    assert sorted(r.slot for r in index) == list(range(len(sequences)))
    assert list(token_shards.read_sequences(target, slot=70, length=64, per_shard=50)) == sequences[70:]
    assert sum(map(len, sequences)) % 64 == 0
    wanted = Counter(b"".join((t or "").encode() for t in texts))
    assert Counter(b for b in b"".join(sequences) if b != 0xFF) == wanted


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = [[float(x) for x in draw.normal(0, 0.2, 8)] for _ in range(150)]
    vectors += [vectors[0]] * 29 + [[]] + [[0.0] * 8, None, [float("nan")] * 8, [1.0, None] + [0.0] * 6]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = topk.top_matches(df, F.col("vec_id") % 20 == 0, k=7).collect()
    vectors[179] = [0.0] * 8  # the empty vector scores like this one
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors[:181])}
    want = set()
    for q in range(0, 181, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in found} == want


def test_language_model_scores(spark):
    draw = random.Random(8)
    # Invented sentences in two made-up languages, so that a word tells what may follow.
    texts = [" ".join(draw.choices(["el", "la", "sol", "mar"] if i % 2 else ["the", "a", "sun", "sea"], k=30)) for i in range(400)]
    texts += [None, "", "Unseen wörds The"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.scored(docs, F.col("doc_id") % 7 == 2).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*(t or "").lower().split(), "\n"])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = found[i]
        assert abs(row.base_score - base) < 1e-6
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert language_model.scored(docs.limit(0), F.lit(False)).count() == 0


def test_class_probabilities_add_up_to_one():
    draw = np.random.default_rng(2)
    share = draw.dirichlet(np.ones(60))
    learner = language_model.Learner(language_model.first_model(share), share, rate=0.03, seed=1)
    learner.learn(draw.integers(0, 60, (3, 5000)))
    after = language_model.normalisers(learner.flat, np.arange(60))
    far, near, word = (x.ravel() for x in np.meshgrid(*[np.arange(60)] * 3, indexing="ij"))
    odds = language_model.log_odds(learner.flat, np.stack([far, near, word]))
    chances = np.exp(odds - after[far, near]).reshape(60, 60, 60)
    assert np.allclose(chances.sum(axis=2), 1, atol=1e-3)


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("web", "en", 10, 1.0), ("web", "fr", 1000, 1.0), ("book", "en", 1000, 1.0), ("book", "fr", 1000, 1.0)],
        "domain string, lang string, tokens long, weight double")
    given = {(r.domain, r.lang): round(r.budget) for r in mixing.leaf_budgets(leaves, ["domain", "lang"], 1, 400).collect()}
    assert given == {("web", "en"): 10, ("web", "fr"): 190, ("book", "en"): 100, ("book", "fr"): 100}
    given = {(r.domain, r.lang): round(r.budget) for r in mixing.leaf_budgets(leaves, ["domain", "lang"], 1, 2510).collect()}
    assert given == {("web", "en"): 10, ("web", "fr"): 1000, ("book", "en"): 750, ("book", "fr"): 750}


def test_mix_meets_the_budget_and_repeats_small_sources(spark):
    docs = [(i, "big" if i < 900 else "small", 10) for i in range(1000)] + [(2000, None, None)]
    mix = mixing.mixed(spark.createDataFrame(docs, "doc_id long, source string, n long"),
                       {"source": F.col("source")}, F.col("n"), temperature=0.5, epochs=4)
    counts = {r.source: r.n for r in mix.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts == {"big": 750, "small": 250, None: 1}
    epochs = {r.epoch: r.n for r in mix.where("source = 'small'").groupBy("epoch").agg(F.count("*").alias("n")).collect()}
    assert epochs == {1: 100, 2: 100, 3: 50}
