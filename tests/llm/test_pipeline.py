"""The whole corpus pipeline on a small corpus built here."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import bpe, queries


def test_pipeline_keeps_each_clean_document_once(spark, tmp_path, monkeypatch):
    ranks = [bytes([b]) for b in range(256)] + [b"th", b"the", b" the"]
    (tmp_path / queries.RANK_FILE).write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(ranks)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(3, 8))) for _ in range(400)]
    # Made-up documents: clean ones of invented words, junk of repeated symbols, and copies of the first clean one.
    clean = {i: f"The {' '.join(draw.choices(words, k=40))}." for i in range(120)}
    junk = {i: "$$$ 777 !!! " * draw.randint(5, 30) + str(i) for i in range(200, 320)}
    copies = dict.fromkeys(range(400, 430), clean[0])
    menu = "Home | About | Contact"
    texts = {i: f"{t}\n{menu}" if i in clean and i % 3 == 1 else t for i, t in (clean | junk | copies).items()}
    folder = f"{tmp_path}/tables"
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, folder)
    found = found.select("doc_id", bpe.token_bytes(queries.vocabulary(spark), F.col("token_ids")).alias("text")).collect()
    group = {0, *copies}
    assert len([r for r in found if r.doc_id in group]) == 1
    assert {r.doc_id: bytes(r.text).decode() for r in found if r.doc_id not in group} == {i: t for i, t in clean.items() if i}
    assert len(found) == len(clean)
