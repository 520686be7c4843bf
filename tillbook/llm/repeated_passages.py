"""Remove passages that repeat those of earlier documents, byte by byte.

A suffix array finds repeats by ranking every position by ever longer strings.
Doubling the ranks of all positions moves the corpus several times its size, so
positions are ranked in two rounds only, and most never take part one by one:

1. Every string of ``length`` bytes is led by its smallest ``GRAM``-byte string (by
   fingerprint), and neighbouring strings mostly share their leader.  Spark sorts
   one row per such run: leader and the whole text of the run.  A run whose text
   stands in an earlier document is settled, and so is one whose leader has no other text.
2. For the few runs left, Spark sorts the strings of full length.

Ranks are 64-bit fingerprints, which are equal for equal strings in all tasks.
They grow with the corpus, so they reach the texts by shuffled joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch
from tillbook.llm.words import mix, power_tables, slices, text_bytes

GRAM = 20
_BYTES = np.random.default_rng(50).integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
LAST = 2**63 - 1


@dataclass
class Runs:
    """Runs of neighbouring strings with one leader, over several texts in a row."""

    data: np.ndarray
    offsets: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # start of a run's first string
    last: np.ndarray  # start of its last string
    leader: np.ndarray
    text: np.ndarray  # fingerprint of all its bytes
    total: np.ndarray
    down: np.ndarray

    def strings(self, at: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the strings of ``length`` bytes that start at ``at``."""
        return mix((self.total[at + length] - self.total[at]) * self.down[at])


def find_runs(column: pa.Array, length: int) -> Runs:
    data, offsets = text_bytes(column)
    n = len(data)
    up, down = power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[:n], out=total[1:])
    none = np.zeros(0, dtype=np.int64)
    runs = Runs(data, offsets, none, none, none, none.astype(np.uint64), none.astype(np.uint64), total, down)
    gram = min(GRAM, length)
    if n < length:
        return runs
    low, span, width = runs.strings(np.arange(n - gram + 1), gram), 1, length - gram + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(low)]
    inside = np.arange(len(low)) + length <= offsets[owner + 1]
    at = np.flatnonzero(inside)
    if not len(at):
        return runs
    new = np.ones(len(at), dtype=bool)
    new[1:] = (low[at[1:]] != low[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
    runs.first, runs.last = at[new], np.append(at[np.flatnonzero(new)[1:] - 1], at[-1])
    runs.doc, runs.leader = owner[runs.first], low[runs.first]
    runs.text = mix((total[runs.last + length] - total[runs.first]) * down[runs.first] + (runs.last - runs.first).astype(np.uint64))
    return runs


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _listed(lists: pa.Array, doc: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of its document."""
    edges = np.searchsorted(doc, np.arange(len(lists) + 1))
    held = np.zeros(len(values), dtype=bool)
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if b > a and lists[i].is_valid:
            held[a:b] = np.isin(values[a:b], lists[i].values.to_numpy(zero_copy_only=False).view(np.uint64))
    return held


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out each byte that lies in a string of ``length`` bytes that a document with a smaller id holds too.

    Takes ``doc_id`` (a whole number) and ``text``; other columns are ignored.  Texts are
    compared as UTF-8 as given, also where the earlier passage goes itself.  Returns
    per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept``, the bytes that stay.  A NULL text is empty.  Rows that
    share an id don't count as earlier than each other; rows without one come last.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), "text")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            runs = find_runs(rows.column(2), length)
            yield pa.record_batch([rows.column(1).take(pa.array(runs.doc)), _signed(runs.leader), _signed(runs.text)], ["id", "leader", "run"])

    def strings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            runs = find_runs(rows.column(2), length)
            open_ = np.flatnonzero(_listed(rows.column(4), runs.doc, runs.text))
            sizes = runs.last[open_] - runs.first[open_] + 1
            at = np.repeat(runs.first[open_] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(open_) else open_
            yield pa.record_batch([rows.column(1).take(pa.array(np.repeat(runs.doc[open_], sizes))), _signed(runs.strings(at, length))], ["id", "string"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            runs = find_runs(rows.column(2), length)
            change = np.zeros(len(runs.data) + 1, dtype=np.int64)
            whole = _listed(rows.column(3), runs.doc, runs.text)
            np.add.at(change, runs.first[whole], 1)
            np.subtract.at(change, runs.last[whole] + length, 1)
            open_ = np.flatnonzero(_listed(rows.column(4), runs.doc, runs.text))
            sizes = runs.last[open_] - runs.first[open_] + 1
            if len(open_):
                at = np.repeat(runs.first[open_] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
                gone = at[_listed(rows.column(5), np.repeat(runs.doc[open_], sizes), runs.strings(at, length))]
                np.add.at(change, gone, 1)
                np.subtract.at(change, gone + length, 1)
            removed = np.cumsum(change[:-1]) > 0
            kept, spans = [], []
            for a, b in zip(runs.offsets[:-1], runs.offsets[1:], strict=True):
                here = removed[a:b]
                kept.append(runs.data[a:b][~here].tobytes())
                spans.append(int(here[:1].sum() + (here[1:] & ~here[:-1]).sum()))
            size = np.diff(runs.offsets)
            left = np.array([len(k) for k in kept])
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.record_batch(
                [rows.column(0), pa.array(size), pa.array(size - left), pa.array(spans, pa.int64()), pa.array(digests), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    runs = docs.mapInArrow(runs_of, "id long, leader long, run long")
    by_run, by_leader = Window.partitionBy("leader", "run"), Window.partitionBy("leader")
    judged = runs.repartition("leader").select(
        "id", "run", (F.min("id").over(by_run) < F.col("id")).alias("repeated"),
        (F.min("run").over(by_leader) != F.max("run").over(by_leader)).alias("varied"),
    )
    marks = judged.where("repeated or varied").groupBy("id").agg(
        F.collect_set(F.when(F.col("repeated"), F.col("run"))).alias("repeated"),
        F.collect_set(F.when(~F.col("repeated"), F.col("run"))).alias("varied"),
    )
    marks = scratch.save(marks, "marks")
    strings = docs.join(marks.where(F.size("varied") > 0), "id").select("doc_id", "id", "text", "repeated", "varied").mapInArrow(strings_of, "id long, string long")
    again = strings.withColumn("earliest", F.min("id").over(Window.partitionBy("string"))).where("earliest < id")
    again = scratch.save(again.groupBy("id").agg(F.collect_set("string").alias("strings")), "strings")
    marked = docs.join(marks, "id", "left").join(again, "id", "left").select("doc_id", "id", "text", "repeated", "varied", "strings")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
