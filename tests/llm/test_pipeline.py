"""The corpus pipeline from its first to its last stage, on documents made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline

GOOD = "river stone harbour lantern meadow copper winter garden letter window bridge morning silver forest candle market".split()
BAD = "zorg blix fnarg krell vex grub snark drool".split()


def test_the_right_documents_reach_the_end(spark, tmp_path):
    rng = random.Random(2)
    line = lambda words, n: " ".join(rng.choice(words) + str(rng.randint(0, 99)) * (rng.random() < 0.3) for _ in range(n))
    text = lambda words: "\n".join(line(words, 15) for _ in range(8))
    docs = {i: text(GOOD) for i in range(60)}
    toxic = {100 + i: text(BAD) for i in range(60)}
    notice, item = line(GOOD, 12), line(GOOD, 30)
    docs[5] += "\n" + notice
    docs |= {200: docs[1], 201: docs[2].replace("river", "brook", 1), 202: f"{notice}\n{text(GOOD)}", 203: f"{text(GOOD)}\n{item} {line(GOOD, 9)}"}
    rows = [(i, t, "en", "web", len(t)) for i, t in (docs | toxic).items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 100), int(i >= 100)) for i in [*range(50), *range(100, 150)]], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    want = {i: docs[i] for i in range(60)} | {202: docs[202].split("\n", 1)[1]}
    assert got == want
