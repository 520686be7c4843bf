"""Quality rules from how well a public tokenizer fits a text.

Ordinary text of a language has a typical number of characters per token, share
of tokens that are mere pieces of characters, and variety of tokens.  Each text
is measured with a byte-level vocabulary.  Bands around the median of its
language, as wide as ordinary texts of that language need, reject what is far
outside.  Texts without a language share the band of all such texts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side
from tillbook.llm.words import find_words, slices

# How the vocabulary's authors split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 8
# Distance from the median, in interquartile ranges, beyond which a text is rejected.
REACH = 5.0

LONGEST_BLANK = 100_000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def cut_blanks(text: str, longest: int = LONGEST_BLANK) -> list[str]:
    """The text in pieces without a longer run of white space, which the tokenizer's pattern can't take."""
    if len(text) <= longest:
        return [text]
    cuts = [at for run in re.finditer(r"\s+", text) for at in range(run.start() + longest, run.end(), longest)]
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


def read_vocabulary(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _is_piece(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


class Measure:
    """Characters per token, share of pieces of characters, and entropy per token of texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoding = None

    def __getstate__(self):
        return {"ranks": self.ranks, "encoding": None}

    def __call__(self, text: str) -> tuple[int, float, float, float]:
        if self.encoding is None:
            import tiktoken

            self.encoding = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
            self.piece = np.zeros(max(self.ranks.values()) + 1, dtype=bool)
            self.piece[[rank for token, rank in self.ranks.items() if _is_piece(token)]] = True
        ids = np.fromiter(chain.from_iterable(map(self.encoding.encode_ordinary, cut_blanks(text))), dtype=np.int64)
        if not len(ids):
            return 0, 0.0, 0.0, 0.0
        part = np.unique(ids, return_counts=True)[1] / len(ids)
        return len(ids), len(text) / len(ids), float(self.piece[ids].mean()), float(-(part * np.log2(part)).sum() / np.log2(len(ids) + 1))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(key: np.ndarray) -> int:
    """Words in runs of ``WINDOW`` words that stand in the text twice or more."""
    if len(key) <= WINDOW:
        return 0
    run = np.zeros(len(key) - WINDOW + 1, dtype=np.uint64)
    for j in range(WINDOW):
        run = run * np.uint64(0xD6E8FEB86659FD93) + key[j : j + len(run)]
    _, where, counts = np.unique(run, return_inverse=True, return_counts=True)
    change = np.zeros(len(key) + 1, dtype=np.int64)
    start = np.flatnonzero(counts[where] > 1)
    np.add.at(change, start, 1)
    np.add.at(change, start + WINDOW, -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def measure_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Figures of every text: words, characters, symbols, repeats, and its fit to the vocabulary file."""
    measure = docs.sparkSession.sparkContext.broadcast(Measure(read_vocabulary(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = find_words(rows.column(2), cased=True)
            inside = np.zeros(len(words.data) + 1, dtype=np.int64)
            inside[words.start] += 1
            np.subtract.at(inside, words.end, 1)
            chars = (np.cumsum(inside[:-1]) > 0) & ((words.data & 0xC0) != 0x80)
            total = lambda flag, at=words.offsets: np.diff(np.concatenate([[0], np.cumsum(flag)])[at])
            edges = np.concatenate([[0], np.cumsum(words.counts)])
            texts = pc.fill_null(rows.column(2), "").to_pylist()
            fit = np.array([measure.value(t) for t in texts])
            columns = [
                *rows.columns[:2], words.counts, total(chars), total(_SYMBOL[words.data]), [_repeated_lines(t.encode()) for t in texts],
                [_repeated_words(words.key[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], fit[:, 0].astype(np.int64), *fit[:, 1:].T,
            ]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
    fits = ["chars_per_token", "piece_share", "entropy"]
    names = ["doc_id", "lang", *counts, *fits]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, lang string, {', '.join(f'{c} long' for c in counts)}, {', '.join(f'{c} double' for c in fits)}"
    return docs.select("doc_id", F.col("lang").cast("string"), "text").mapInArrow(run, schema)


def judge_fertility(docs: DataFrame, vocabulary: str | None = None, reach: float = REACH) -> DataFrame:
    """Reject texts that are too short, repeat themselves, or fit the tokenizer unlike their language.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  ``vocabulary`` is a
    file of ranked tokens; the default is the multilingual one in ``TOKENIZER_DIR``.
    Returns a row per document with its figures, ``base_failed`` (under 20 words, or over
    30 % of them in repeated runs of 8) and ``kept``.  The bands are taken from all
    documents that don't fail that.  A NULL text has no words and fails.
    """
    scratch = Scratch(docs.sparkSession, "fertility")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = scratch.save(measure_documents(docs, vocabulary).withColumn("base_failed", failed), "measured")
    figures = ("chars_per_token", "piece_share", "entropy")
    quartiles = measured.where("not base_failed").groupBy(F.col("lang").alias("_lang"))
    bands = scratch.save(quartiles.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"_{c}") for c in figures]), "bands")
    outside = F.lit(False)
    for c in figures:
        low, middle, high = (F.col(f"_{c}")[i] for i in range(3))
        outside = outside | (F.abs(F.col(c) - middle) > reach * F.greatest(high - low, 0.02 * middle, F.lit(0.01)))
    joined = measured.join(small_side(bands), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False))).select(*measured.columns, "kept")
