"""Spelling variants on words made up for these tests, compared with every word against every other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillbook.llm.spelling import spelling_variants, words_of

SCHEMA = "doc_id long, text string, word string, id long"


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_comparing_all(rows, slips: int) -> dict:
    total: Counter[str] = Counter()
    for doc_id, text, *_ in rows:
        total.update(words_of(doc_id, text or "", slips))
    n = {w: c for w, c in total.items() if len(w) >= 5 and c >= 3}
    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in beside.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(beside[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("slips", [97, 3])
def test_variants_equal_a_comparison_of_all_words(spark, slips):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(3, 8)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 300))), "x", i) for i in range(40)]
    rows += [(None, None, None, None), (None, "AAAAA aaaaa aaaaa", None, None), (7, "", "", 7), (1, "aaaaab " * 30 + "Ébbbbb " * 5, "y", 1)]
    rows += [rows[3]] * 2 + [(900, ("ab" * 3000 + " ") * 3 + ("ab" * 2999 + "a ") * 9, "z", 0), (902, "ccccc " * 40 + "ccccd " * 15 + "cccdd " * 5, "", 1)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3), slips=slips).collect()}
    assert got == by_comparing_all(rows, slips)
    assert any(form and root != form for form, root, *_ in got.values())


def test_a_slip_takes_the_letter_that_document_and_word_name():
    import zlib

    for doc_id in range(300):
        h = zlib.crc32(f"{doc_id}:übung".encode())
        want = "übung" if h % 97 else "übung"[: h % 5] + "übung"[h % 5 + 1 :]
        assert words_of(doc_id, "1übung2") == {want: 1}
    assert words_of(1, "ÀB×c don't", 10**12) == {"Àb×c": 1, "don": 1, "t": 1}


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
