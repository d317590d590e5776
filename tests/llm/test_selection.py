"""Phrases, resampling and chat formatting against brute force, and columns that must pass through."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, lines, mixing, phrases, quality, resampling, simhash

LOWER = {c: c + 32 for c in range(65, 91)}


def expected_phrases(docs, top, min_count, cover):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for m in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    rows = set()
    for lang, seen in counts.items():
        longer = Counter()
        for run, a in seen.items():
            if len(run) == 3 and a >= min_count:
                longer[run[:2]], longer[run[1:]] = max(longer[run[:2]], a), max(longer[run[1:]], a)
        found = []
        for run, a in seen.items():
            if len(run) > 1 and a >= min_count and not (len(run) == 2 and longer[run] and 100 * longer[run] >= cover * a):
                score, _, l, r = min((10**6 * a * a // (seen[run[:k]] * seen[run[k:]]), k, seen[run[:k]], seen[run[k:]])
                                     for k in range(1, len(run)))
                found.append((-score, -a, " ".join(run).encode(), l, r))
        n = sum(a for run, a in seen.items() if len(run) == 1)
        rows |= {(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return rows


@pytest.mark.parametrize("top", [3, 2000])
def test_phrases_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "PIECE_BYTES", 50)
    monkeypatch.setattr(phrases, "TOKENS", 40)
    monkeypatch.setattr(phrases, "COUNTED", 30)
    draw = random.Random(5)
    words = ["New", "york", "city", "É", "été", "of", "the", "a", "x\x00y", "zz"]
    docs = [("".join(draw.choices(words, range(1, 11))[0] + draw.choice([" ", " ", "  ", "\t", ", ", "\n", "."])
                     for _ in range(draw.randint(0, 80))), draw.choice(["en", "en", "en", "fr", None])) for _ in range(300)]
    docs += [("new york city hall " * 3000, "en"), ("new york city", "de"), (None, "en"), ("", None), (" .,\n", "es")]
    df = spark.createDataFrame([(t, l, 1) for t, l in docs], "text string, lang string, score int").repartition(5)
    found = phrases.collocations(df, top=top, min_count=4, cover=50)
    assert {tuple(r) for r in found.collect()} == expected_phrases(docs, top, 4, 50)
    assert phrases.collocations(df.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, first, rest = 10**13 + 7, 10**13 + 9, 10**13 + 8
    row = spark.createDataFrame([(a, first, rest)], "a long, l long, r long").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (first * rest)


def expected_draw(docs, target, percent, min_words, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in runs]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = source.total() + buckets, wanted.total() + buckets
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in range(buckets)]
    rows = []
    for key, text in docs:
        words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    fit = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = fit[:len(fit) * percent // 100]
    left = Counter(r[:4] for r in rows) - Counter(r[:4] for r in drawn)
    return Counter((*r[:4], i) for i, r in enumerate(drawn, 1)) + Counter({(*r, None): n for r, n in left.items()})


def test_draw_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 20)
    draw = random.Random(9)
    text = lambda: " ".join(draw.choices(["Sun", "sea-side", "42", "été", "rain", "fog"], k=draw.randint(0, 30)))
    docs = [(i, text()) for i in range(150)] + [(3, "sun sea rain fog sun sea")] * 40 + [(None, "fog fog fog fog fog"), (-5, None), (900, "")]
    target = [text() for _ in range(10)] + [None]
    tables = [spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("kept out")),
              spark.createDataFrame([(t,) for t in target], "text string")]
    for percent in (0, 25, 60, 100):
        found = resampling.resampled(*tables, percent=percent, min_words=5, buckets=50, seed=3)
        assert Counter(tuple(r) for r in found.collect()) == expected_draw(docs, target, percent, 5, 50, 3)
    assert resampling.resampled(tables[0].limit(0), tables[1]).count() == 0


def test_formatted_chats_can_be_read_back(spark):
    # Made-up chat turns, some of them holding control strings of chat templates.
    said = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|turn|> <\\\\|end|>", "[", "<", "|>", "é\n\n", "", None, "<s><s>", "[\\INST]", "x" * 500]
    rows = [(i % 7, i, ["user", "assistant", "system", None, "<|text|>"][i % 5], said[i % 12]) for i in range(300)]
    rows += [(None, 1, "assistant", "nobody's"), (3, 2, "user", "again"), (3, 2, "user", "again"), (8, None, "user", "?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (1, 300, 1 << 20):
        found = {r.conv_id: r for r in chat.digests(chat.formatted(turns, chat.text_part(F.col("text")), size)).collect()}
        assert len(found) == 9
        for key in {r[0] for r in rows}:
            mine = sorted((r for r in rows if r[0] == key), key=lambda r: tuple((x is not None, x or 0 if i < 2 else x or "") for i, x in enumerate(r)))
            whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in mine)
            learned = "".join(text or "" for _, _, role, text in mine if role == "assistant")
            row = found[None if key is None else str(key)]
            assert (row.n_turns, row.turns_sha256) == (len(mine), hashlib.sha256(whole.encode()).hexdigest())
            assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.formatted(turns.limit(0), chat.text_part(F.col("text"))).count() == 0


def test_attachments_keep_their_place(spark):
    parts = [("text", "See ", None, None), ("image", None, "a.png", 1500.0), ("text", "<|image|>", None, None),
             ("audio", None, "b.wav", 2.5), ("film", None, "c.mov", None), None]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn int, role string, parts {chat.PARTS}")
    row = chat.formatted(turns, F.col("parts")).first()
    assert row.formatted == ("<|turn|>assistant<|text|>See <|image|><\\|image|><|audio|><|document|><|end|>"
                             "<|turn|>user<|text|><|end|>")
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 2), ("audio", "b.wav", 63), ("document", "c.mov", 0)]
    assert all(row.formatted.startswith(f"<|{a.kind}|>", a.place) for a in row.attachments)
    assert [row.formatted[s.start:s.stop] for s in row.loss] == ["See ", "<\\|image|>"]
    assert row.expanded_tokens == 65
    assert list(chat.read_turns(row.formatted)) == [("assistant", "See <|image|>"), ("user", "")]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = ["the first of three unlike texts", "a second one about other things", "and the last with more words in it"]
    rows = [(None, texts[0]), (7, texts[1]), (7, texts[2]), (9, texts[1]), (7, texts[2]), (None, texts[0])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in kept.collect()) == Counter([(None, texts[0]), (7, texts[1]), (7, texts[2])])


def test_columns_of_any_name_pass_through(spark):
    names = ["_host", "_path", "_lines", "_kept", "_odds", "_shift", "_of", "_whole", "_cut", "_copies", "_tokens", "_branch", "_id",
             "host", "lines", "kept", "shift", "own_host", "own_id", "own_hash", "kept_id", "fingerprint", "a.b"]
    docs = spark.createDataFrame([(i, f"text {i} of its own\nsame line", "h", "en") for i in range(9)],
                                 "doc_id long, text string, source string, lang string")
    docs = docs.select("*", *(F.lit(f"value of {name}").alias(name) for name in names))
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    results = [lines.without_boilerplate(docs), quality.with_quality(docs, labels), simhash.without_near_duplicates(docs),
               mixing.mixed(docs, {"source": F.col("source")}, F.lit(5))]
    for result in results:
        rows = result.select(*(F.col(f"`{name}`") for name in names)).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(f"value of {name}" for name in names)]
