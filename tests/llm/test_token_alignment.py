"""Token alignment compared with whole texts read by both tokenizers and every token against every other."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from tillbook.llm.token_alignment import align_tokens, byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")
SCHEMA = "doc_id long, text string, row string, pairs string, n_a string"
ODD = [
    None, "", " ", "  ", "a ", "a  b   c\n\n d\t e \n", "\n x", "<|endoftext|> </s> <s>a", "▁x ▁", "a  b　 c \x1c d!!\x1c!!  ",
    "don't \"'sa 12 3456", "\U0001f600 é𝔘 ‍﻿ x", "x" * 500, "\x00 a\x00", "ﬁ Å Å ½ ①   a", "a '  b!  !!",
]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def by_comparing_all(rows) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters, names = byte_letters(), {i: t for t, i in first.get_vocab().items()}
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    read, held = [], Counter()
    for doc_id, text, *_ in rows:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        x, y = [bytes(letters[c] for c in names[i]) for i in a], [piece(i) for i in b]
        if not text or not b"".join(x) == b"".join(y) == (" " + text).encode():
            read.append((doc_id, 0, 0, [], []))
            continue
        x, y = spans(x), spans(y)
        links = [(i, j) for i, (p, q) in zip(a, x, strict=True) for j, (r, s) in zip(b, y, strict=True) if p < s and r < q]
        groups, last = [], 0
        for end in sorted({e for _, e in x} & {e for _, e in y}):
            inside = lambda ids, places: ",".join(str(i) for i, (_, e) in zip(ids, places, strict=True) if last < e <= end)
            groups.append(f"{inside(a, x)}|{inside(b, y)}")
            last = end
        held.update(set(links))
        read.append((doc_id, len(a), len(b), groups, links))
    best: dict = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [
        (d, na, nb, len(g), len(ls), sum(held[x] == best[x[0]] for x in ls), sum(held[x] for x in ls), digest(g)) for d, na, nb, g, ls in read
    ]


def test_matches_equal_a_comparison_of_all_tokens(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["the", "é", "ing", "ß", "A", "tion", "!", "7", "ч", "\n"]) for _ in range(rng.randint(1, 4)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(1, 120))), "r", "p", "n") for i in range(40)]
    rows += [(100 + i, text, None, None, None) for i, text in enumerate(ODD)] + [rows[0], (None, "no id", None, None, None)]
    got = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    order = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, got), key=order) == sorted(by_comparing_all(rows), key=order)


def test_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA)).collect() == []
