"""Align the tokens of two tokenizers: which tokens of one stand for which tokens of the other.

One tokenizer is a byte-level BPE, the other a piece model that marks white space and falls
back to bytes.  Both cut the same bytes, so tokens are aligned by the places they cover.

Where a text has a space after something other than white space, both vocabularies start a new
token, for none has a token that reaches over such a place (checked when they are loaded).
These anchors split a text into windows of a word or two, which both tokenizers read alike
wherever they stand.  A window is tokenized and aligned once and remembered; its bytes stand for its
two rows of token ids, since both must spell them exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side
from tillbook.llm.words import slices

ANCHOR = re.compile(r"(?<=\S)(?= )")
# Windows that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
# Pairs of tokens are numbered: the first id moved up by so many bits, plus the second.
SHIFT = 20
# Pairs are 17 bytes wide, so a table of this many is small enough to broadcast.
BROADCAST_PAIRS = 2_000_000


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Windows:
    """Both tokenizers, and the windows they have met: counts, groups as text, and linked pairs of each."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=pieces)
        letter = byte_letters()
        tokens = self.first.get_vocab()
        self.bytes_a = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes_a[i] = bytes(letter[c] for c in token)
        self.bytes_b = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.named = np.array([[f"{sign}{i}" for i in range(max(len(self.bytes_a), len(self.bytes_b)))] for sign in ";|,"], dtype=object)
        if any(ANCHOR.search(token.decode(errors="replace")) for token in (*self.bytes_a, *self.bytes_b)):
            raise ValueError("a token reaches from one word into the next")
        self.blank = self.second.piece_to_id("▁")
        self.forget()

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = array("q")  # three for each window: tokens of both kinds, groups
        self.links, self.link_ends = array("q"), array("q", [0])

    def learn(self, windows: list[str]) -> None:
        ours = [e.ids for e in self.first.encode_batch_fast(windows, add_special_tokens=False)]
        # The piece model puts a space before what it reads; a lone space is its blank piece.
        theirs = [ids or [self.blank] for ids in self.second.encode([w[1:] for w in windows], num_threads=1)]
        self._align(windows, ours, theirs)

    def _align(self, windows: list[str], ours: list[list[int]], theirs: list[list[int]]) -> None:
        """Remember windows that stand in a row; one that its tokens don't spell is set apart by halving the row."""
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ours, theirs))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64) for ids in (ours, theirs))
        spelled = b"".join(map(self.bytes_a.__getitem__, a)), b"".join(map(self.bytes_b.__getitem__, b))
        if not spelled[0] == spelled[1] == "".join(windows).encode():
            if len(windows) == 1:
                self.number[windows[0]] = len(self.groups)
                self.groups.append(None)
                self.counts.extend((0, 0, 0))
                self.link_ends.append(len(self.links))
            else:
                half = len(windows) // 2
                self._align(windows[:half], ours[:half], theirs[:half])
                self._align(windows[half:], ours[half:], theirs[half:])
            return
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last = end_a[np.cumsum(n_a) - 1]  # where each window ends
        # Each stretch between two ends of any kind belongs to one token of both sides: a link.
        both = np.sort(np.append(end_a, end_b))
        again = np.diff(both, prepend=0) == 0
        ends, common = both[~again], both[again]
        links = a[np.searchsorted(end_a, ends)] * (1 << SHIFT) + b[np.searchsorted(end_b, ends)]
        link_ends, group_ends = (np.searchsorted(x, last, side="right") for x in (ends, common))
        # The ids in the order in which groups name them, each with the sign that stands before it.
        side = np.append(2 * np.searchsorted(common, end_a), 2 * np.searchsorted(common, end_b) + 1)
        order = np.argsort(side, kind="stable")
        side = side[order]
        sign = np.where(np.diff(side, prepend=-1) == 0, 2, side % 2)
        named = self.named[sign, np.append(a, b)[order]].tolist()
        upto = np.cumsum(n_a + n_b).tolist()
        self.number.update(zip(windows, range(len(self.groups), len(self.groups) + len(windows)), strict=True))
        self.groups += ["".join(named[i:j]) for i, j in zip([0, *upto], upto, strict=False)]
        self.counts.frombytes(np.column_stack([n_a, n_b, np.diff(group_ends, prepend=0)]).astype(np.int64).tobytes())
        self.link_ends.frombytes((link_ends + len(self.links)).astype(np.int64).tobytes())
        self.links.frombytes(links.tobytes())

    def read(self, texts: list[str | None]) -> pa.RecordBatch:
        """Counts, digest and linked pairs of each text."""
        if len(self.number) > REMEMBERED:
            self.forget()
        cut = [ANCHOR.split(" " + text) if text else [] for text in texts]
        new = set(chain.from_iterable(cut)) - self.number.keys()
        if new:
            self.learn(list(new))
        digests, used, sizes = [], [], []
        for windows in cut:
            numbers = list(map(self.number.__getitem__, windows))
            groups = list(map(self.groups.__getitem__, numbers))
            if None in groups:  # some bytes are lost, so nothing is aligned
                numbers = groups = []
            digests.append(hashlib.sha256("".join(groups)[1:].encode()).hexdigest() if groups else "")
            used += numbers
            sizes.append(len(numbers))
        used = np.array(used, dtype=np.int64)
        doc = np.repeat(np.arange(len(texts)), sizes)
        counts = np.array(self.counts, dtype=np.int64).reshape(-1, 3)[used]
        totals = [np.bincount(doc, weights=c, minlength=len(texts)).astype(np.int64) for c in counts.T]
        ends = np.array(self.link_ends, dtype=np.int64)
        many = ends[used + 1] - ends[used]
        at = np.arange(many.sum()) + np.repeat(ends[used] - (np.cumsum(many) - many), many)
        # Text and pair in one number each, so that one plain sort counts the pairs of every text.
        held = np.sort((np.repeat(doc, many) << 2 * SHIFT) + np.array(self.links, dtype=np.int64)[at])
        new = np.flatnonzero(np.diff(held, prepend=-1))
        times, holder, pairs = np.diff(np.append(new, len(held))), held[new] >> 2 * SHIFT, held[new] & (1 << 2 * SHIFT) - 1
        links = np.bincount(doc, weights=many, minlength=len(texts)).astype(np.int64)
        edges = pa.array(np.append(0, np.cumsum(np.bincount(holder, minlength=len(texts)))), pa.int32())
        columns = [*map(pa.array, totals), pa.array(links), pa.array(digests, pa.string())]
        columns += [pa.ListArray.from_arrays(edges, pa.array(pairs)), pa.ListArray.from_arrays(edges, pa.array(times.astype(np.int32)))]
        return pa.record_batch(columns, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


@cache
def _windows(byte_level: str, pieces: str) -> Windows:
    return Windows(byte_level, pieces)


def _reader(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(byte_level, pieces)
        for rows in slices(batches):
            read = windows.read(rows.column(2).to_pylist())
            yield pa.record_batch([*rows.columns[:2], *read.columns], ["row", "doc_id", *read.schema.names])

    return run


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every text, and how usual the matches are in all texts.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``byte_level`` is the file of a
    byte-level tokenizer, which reads a space and the text; ``pieces`` that of a piece model, which
    adds the space itself.  By default they are in the folder that TOKENIZER_DIR names.  Names of
    special tokens are plain text.

    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``, the
    stretches between ends that both share; ``n_links``, the pairs of tokens that share a byte;
    ``n_best``, those of them that no other partner of the first token beats in the number of texts;
    ``count_sum``, the sum over the links of the number of texts that hold the pair; and ``groups_sha256``,
    the digest of the token ids of all groups.  A text that is NULL or empty, or that one of the
    tokenizers can't give back, has no tokens: zeros and an empty digest.
    """
    folder = os.environ.get("TOKENIZER_DIR", "") if byte_level is None or pieces is None else ""
    files = byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model")
    scratch = Scratch(docs.sparkSession, "token-alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    figures = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    read = scratch.save(rows.mapInArrow(_reader(*files), f"row long, doc_id {id_type}, {figures}, pairs array<long>, times array<int>"), "read")

    counted = scratch.save(read.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")), "counted")
    token = F.shiftright("pair", SHIFT).alias("token")
    highest = counted.groupBy(token).agg(F.max("count").alias("highest"))
    judged = counted.select("pair", "count", token).join(highest, "token").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    judged = small_side(scratch.save(judged, "judged"), BROADCAST_PAIRS)
    links = read.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(judged, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return read.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best"), total("count_sum"), "groups_sha256"
    )
