"""Grade documents by ordinal regression on rated examples.

The model is a cumulative-link regression: the chance that a document reaches
grade ``k`` or more is ``sigmoid(w.x - threshold[k])``.  All thresholds share the
weights ``w`` of the document's hashed words, their beginnings, and a few binned figures, such as
the share of symbols.  It is fitted on a bounded random sample of the rated
documents and then grades every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side
from tillbook.llm.words import Words, find_words, mix, slices

HASH_BITS, BINS = 18, 16
PREFIXES = (4, 6)
# Rated documents used to fit, at most; they are the first in a random order of all rated ones.
SAMPLE = 12_000

_KIND = np.zeros(256, dtype=np.int8)
_KIND[[ord(c) for c in "#*$%&|<>{}[]\\^~_=+@"]] = 1
_KIND[48:58] = 2
_KIND[65:91] = 3


def _prefixes(words: Words) -> list[np.ndarray]:
    """Keys of the first ``PREFIXES`` bytes of each word, which inflected forms share."""
    letters = np.append(words.data, np.uint8(0))
    letters = np.where(_KIND[letters] == 3, letters + 32, letters).astype(np.uint64)
    key, keys = np.zeros(len(words.key), dtype=np.uint64), []
    for j in range(max(PREFIXES)):
        at = words.start + j
        key = (key << np.uint64(8)) | np.where(at < words.end, letters[np.minimum(at, len(letters) - 1)], np.uint64(0))
        if j + 1 in PREFIXES:
            keys.append(mix(key + np.uint64(j + 1)))
    return keys


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the features that each text has, and where each text's begin."""
    docs, counts = words.docs, words.counts
    size = np.maximum(np.diff(words.offsets), 1)
    kind = _KIND[words.data]
    share = lambda flag: np.diff(np.concatenate([[0], np.cumsum(flag)])[words.offsets]) / size
    owner = words.doc.astype(np.uint64) << np.uint64(HASH_BITS)
    whole = np.unique(owner | words.key >> np.uint64(64 - HASH_BITS))
    distinct = np.bincount((whole >> np.uint64(HASH_BITS)).astype(np.int64), minlength=docs)
    pair = np.unique(np.concatenate([whole, *(owner | k >> np.uint64(64 - HASH_BITS) for k in _prefixes(words))]))
    figures = [share(kind == 1) * 100, share(kind == 2) * 100, share(kind == 3) * 50, distinct / np.maximum(counts, 1) * 15, np.log2(counts + 1), size / np.maximum(counts, 1)]
    extra = [np.arange(docs, dtype=np.uint64) << np.uint64(32) | (np.clip(f, 0, BINS - 1).astype(np.uint64) + np.uint64((1 << HASH_BITS) + BINS * i)) for i, f in enumerate(figures)]
    mask = np.uint64((1 << HASH_BITS) - 1)
    every = np.concatenate([(pair >> np.uint64(HASH_BITS)) << np.uint64(32) | pair & mask, *extra])
    every.sort()
    doc = (every >> np.uint64(32)).astype(np.int64)
    return (every & np.uint64(2**32 - 1)).astype(np.int32), np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=docs))])


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # one for each grade above the lowest, rising

    def reach(self, index: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Chance of each text to reach each grade above the lowest."""
        score = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[index])])[edges])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def _telling(index: np.ndarray, edges: np.ndarray, grade: np.ndarray, size: int) -> np.ndarray:
    """Features whose use differs between grades by more than chance (chi-squared), seen in five texts or more."""
    grade_of = np.repeat(grade, np.diff(edges))
    seen = np.bincount(index, minlength=size)
    square = np.zeros(size)
    for k, n in enumerate(np.bincount(grade)):
        if n:
            even = np.maximum(seen * (n / len(grade)), 1e-9)
            square += (np.bincount(index[grade_of == k], minlength=size) - even) ** 2 / even
    return (seen >= 5) & (square > max(15.0, 0.0075 * len(grade)))


def fit_grades(index: np.ndarray, edges: np.ndarray, grade: np.ndarray, passes: int = 10, rate: float = 0.3) -> GradeModel:
    """Fit by stochastic gradient ascent of the likelihood, with weights for telling features alone."""
    size = (1 << HASH_BITS) + BINS * 8
    keep = _telling(index, edges, grade, size)[index]
    edges, index = np.concatenate([[0], np.cumsum(keep)])[edges], index[keep]
    grades = max(int(grade.max()), 1)
    model = GradeModel(np.zeros(size), np.linspace(-1.0, 0.0, grades))
    rng = np.random.default_rng(3)
    for done in range(passes):
        step = rate / (1 + 0.3 * done)
        for batch in np.array_split(rng.permutation(len(grade)), max(1, len(grade) // 32)):
            lengths = edges[batch + 1] - edges[batch]
            ends = np.cumsum(lengths)
            at = index[np.repeat(edges[batch + 1] - ends, lengths) + np.arange(ends[-1])]
            reach = model.reach(at, np.append(0, ends))
            # Chances to reach the own grade and the next; the lowest is certain, beyond the highest is nothing.
            full = np.concatenate([np.ones((len(batch), 1)), reach, np.zeros((len(batch), 1))], axis=1)
            slope = full * (1 - full)
            own, following = (np.arange(len(batch)), grade[batch]), (np.arange(len(batch)), grade[batch] + 1)
            chance = np.maximum(full[own] - full[following], 1e-9)
            pull = (slope[own] - slope[following]) / chance
            model.weights += step * np.bincount(at, np.repeat(pull, lengths), minlength=size) / len(batch)
            move = np.zeros_like(full)
            move[own] -= slope[own] / chance
            move[following] += slope[following] / chance
            model.thresholds = np.sort(model.thresholds + step * move[:, 1:-1].mean(axis=0))
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        index, edges = features(find_words(rows.column(1)))
        yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(index))], ["grade", "index"])


def train_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel | None:
    """Fit on ``ratings`` (``doc_id``, ``grade`` from 0) of at most ``sample`` documents; None if no document is rated.

    A document that was rated more than once counts with its lowest grade.
    """
    scratch = Scratch(docs.sparkSession, "grades")
    rated = ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    drawn = small_side(scratch.save(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "drawn"))
    table = docs.select("doc_id", "text").join(drawn, "doc_id").select("grade", "text").mapInArrow(_feature_rows, "grade int, index array<int>").toArrow()
    if not table.num_rows:
        return None
    lists = table.column("index").combine_chunks()
    return fit_grades(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), table.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel | None, least: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``top_chance`` (to reach the highest grade) and ``kept`` (whether that is ``least`` or more).

    All rows and columns stay.  NULL and empty texts are graded by their figures,
    like any text without words.  Without a model every document is kept and has no grade.
    """
    added = ("expected_grade", "top_chance", "kept")
    docs = docs.select(*[c for c in docs.columns if c not in added])
    if model is None:
        return docs.select("*", *[F.lit(None).cast("double").alias(c) for c in added[:2]], F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            reach = shared.value.reach(*features(find_words(rows.column(rows.schema.get_field_index("text")))))
            new = [pa.array(reach.sum(axis=1)), pa.array(reach[:, -1]), pa.array(reach[:, -1] >= least)]
            yield pa.record_batch([*rows.columns, *new], [*rows.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, expected_grade double, top_chance double, kept boolean")
