"""Near-duplicates, fingerprints, boilerplate lines, token ids and quality on small built rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm import bpe, fingerprints, lines, quality, simhash

DOCS = "doc_id long, text string, source string, lang string"


def made_up_texts(n, seed=3):
    """Invented words, with copies, small edits, nulls, blanks and one long text."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeéÖ", k=draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 60))) for _ in range(n)]
    near = [t + " x" for t in texts[:10]]
    return [*texts, *texts[:15], *near, None, "", " \n\t", "one", "One Two", "a b\x1cc d e", "long text " * 3000]


def rows(texts):
    return [(i, t, f"host{i % 2}", "en") for i, t in enumerate(texts)]


def expected_groups(texts):
    prints = []
    for text in texts:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    return prints, group


@pytest.mark.parametrize("tile", [4096, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "PIECE_BYTES", 100)
    texts = made_up_texts(40)
    prints, group = expected_groups(texts)
    found = simhash.near_duplicates(spark.createDataFrame(rows(texts), DOCS)).collect()
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found} == set(zip(range(len(texts)), prints, group))
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows(texts) * 2, DOCS)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_bit_sliced_comparison_equals_pairwise_distances():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 5, np.uint64)[draw.integers(0, 5, 400)]
    prints = base ^ (np.uint64(1) << draw.integers(0, 64, 400, np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 400, np.uint64))
    group = np.sort(draw.integers(0, 3, 400))
    for radius in (0, 1, 2, 3, 4):
        want = {(i, j) for i in range(400) for j in range(i + 1, 400)
                if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
        got = [(int(a), int(b)) for x, y in simhash.near_pairs(prints, group, radius) for a, b in zip(x, y, strict=True)]
        assert len(got) == len(want) and set(got) == want


def test_edit_report_equals_brute_force(spark):
    texts = made_up_texts(30)
    found = {r.doc_id: r for r in fingerprints.edit_report(spark.createDataFrame(rows(texts), DOCS)).collect()}
    assert len(found) == len(texts)
    by_text = {}
    for i in range(len(texts)):
        text, after = texts[i] or "", texts[i - 1] or ""
        moved = len(text) // 3
        edited = text[:len(text) - moved] + after[:moved]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        differ = int(row.fingerprint, 16) ^ int(found[(i - 1) % len(texts)].fingerprint, 16)
        assert row.near_next == 1 - differ.bit_count() / 64
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        if i % 50 == 0:
            assert row.near_documents == sum((int(row.fingerprint, 16) ^ int(r.fingerprint, 16)).bit_count() <= 3
                                             for r in found.values())


def test_boilerplate_lines_are_dropped_by_host(spark):
    docs = [(i, f"only {i}\n\n  Accept cookies \nend {i}", "a", "en") for i in range(10)]
    docs += [(i, f"Accept cookies\nother {i}" if i == 10 else f"other {i}", "b", "en") for i in range(10, 30)]
    docs += [(30, None, "a", None), (31, "", None, None), (32, "Accept cookies", "tiny", "en")]
    found = {r.doc_id: r for r in lines.without_boilerplate(
        spark.createDataFrame(docs, DOCS), ratio=0.2, min_pages=5, dropped_col="dropped").collect()}
    assert len(found) == len(docs)
    assert (found[3].text, found[3].dropped) == ("only 3\n\nend 3", 1)
    assert found[10].text == "Accept cookies\nother 10"
    assert (found[30].text, found[31].text, found[32].text) == (None, "", "Accept cookies")


def test_copies_of_a_page_are_no_boilerplate(spark):
    draw = random.Random(4)
    sentence = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(12))
    story = [sentence() for _ in range(8)]
    copies = ["\n".join(story)] * 5 + ["\n".join([*story[:7], f"{story[7]} edit{i}"]) for i in range(10)]
    texts = [*copies, *(f"{sentence()}\nAll rights reserved\n{sentence()}" for _ in range(35))]
    found = {r.doc_id: r.text for r in lines.without_boilerplate(
        spark.createDataFrame([(i, t, "a", "en") for i, t in enumerate(texts)], DOCS)).collect()}
    assert [found[i] for i in range(15)] == copies
    assert all("All rights reserved" not in found[i] and found[i].count("\n") == 1 for i in range(15, 50))


def test_small_and_large_hosts_lose_repeated_lines(spark):
    docs = [(i, f"own {i} text\nSubscribe now" if i < 3 else f"own {i} text\nsaid twice" if i < 5 else f"own {i} text", "small", "en")
            for i in range(10)]
    docs += [(i, f"own {i} text\nShare this page" if i < 106 else f"own {i} text\nby chance" if i < 110 else f"own {i} text", "large", "en")
             for i in range(100, 600)]
    found = {r.doc_id: r.text for r in lines.without_boilerplate(spark.createDataFrame(docs, DOCS)).collect()}
    cut = {i for i, text, _, _ in docs if found[i] != text}
    assert cut == {0, 1, 2, *range(100, 106)}
    assert all(found[i] == f"own {i} text" for i in cut)


def plain_bpe(ranks, piece):
    parts = [bytes([b]) for b in piece]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == 1 << 30:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


def test_token_ids_equal_plain_merging_and_decode(spark):
    draw = random.Random(2)
    ranks = {bytes([b]): b for b in range(256)}
    while len(ranks) < 600:  # any order of ranks, so merges of lower rank can follow those of higher
        ranks.setdefault(bytes(draw.choices(b"abc !", k=draw.randint(2, 5))), len(ranks))
    vocabulary = bpe.Vocabulary(ranks)
    texts = ["".join(draw.choices(["a", "b", "c", " ", "  ", "\n", "!", "é", "7", "'s"], k=draw.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", "a" * 3000, "ab" * 800 + " " * 300]
    df = bpe.encoded(spark.createDataFrame(rows(texts), DOCS), vocabulary)
    for row in df.withColumn("back", bpe.token_bytes(vocabulary, df.token_ids)).collect():
        text = texts[row.doc_id] or ""
        pieces = [p.encode() for p in bpe._SPLIT.findall(text)]
        assert row.token_ids == [i for p in pieces for i in ([ranks[p]] if p in ranks else plain_bpe(ranks, p))]
        assert bytes(row.back) == text.encode()


def test_quality_is_learned_and_kept_for_clean_documents(spark):
    good = [f"The {w} of plain words number {i} reads well and says a thing." for i, w in enumerate(["cat", "dog"] * 60)]
    bad = [f"BUY!!! NOW$$$ {i} WIN### FREE*** CASH$$$ GO!!! YES%%%" for i in range(60)]
    docs = spark.createDataFrame(rows([*good, *bad, None]), DOCS)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)] + [(1, None)], "doc_id long, quality int")
    rated = {r.doc_id: r.quality for r in quality.with_quality(docs, labels).collect()}
    assert len(rated) == 181
    assert all((rated[i] > 0.5) == (i < 120) for i in range(1, 180, 2))
    assert quality.with_quality(docs, labels.limit(0)).count() == 181


def test_telling_words_are_learned(spark):
    # Made-up remarks; "nitwit" stands for an insult.
    draw = random.Random(5)
    plain = "the sea is calm and boats lie near old stone walls by day".split()
    texts = [" ".join(draw.choices(plain, k=30) + ["Nitwit!"] * (i % 4 == 0) + draw.choices(plain, k=30)) for i in range(400)]
    docs = spark.createDataFrame(rows(texts), DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    assert min(model.telling, key=model.telling.get) == "nitwit"
    assert quality.train(docs, labels, max_words=0).telling == {}
    rated = {r.doc_id: r.quality for r in quality.with_quality(docs, labels).collect()}
    assert all((rated[i] > 0.5) == (i % 4 > 0) for i in range(200, 400))


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(empty).count() == 0
    assert fingerprints.edit_report(empty).count() == 0
    assert lines.without_boilerplate(empty).count() == 0
    assert quality.with_quality(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
