"""Near-duplicate documents: hash minima, banding, exact confirmation, components.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  Each set gets ``BANDS * ROWS`` minima of universal hash
functions; sets that agree in all minima of a band meet in a bucket.  A pair of
similarity 0.8 is missed with a chance of 1 in 10 billion.

A bucket may hold a large share of all documents, so its pairs are never all
listed.  Equal sets are merged first.  Then each bucket compares its members
with one hub, links are confirmed on the full texts, and components are formed;
only members that are still in different components go on.  After a few hubs,
what is left of a bucket is compared in full, so that no component is split: a
small one pair by pair, a large one in blocks whose common shingles are counted
by a matrix product, which returns links alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.llm.scratch import Scratch, small_side
from tillbook.llm.words import distinct_shingles, find_words, mix, slices

BANDS, ROWS = 32, 3
HUB_ROUNDS = 2
# Buckets with more members are compared in blocks of about half as many documents as BLOCK.
LARGE, BLOCK = 48, 1000
# The share of equal minima may lie this far below the threshold before a pair is dropped unread (6 standard deviations).
SLACK = 0.25

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, size=BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(1, 2**63, size=BANDS * ROWS, dtype=np.uint64)


def hash_minima(key: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over each set of keys; sets must not be empty."""
    out = np.empty((len(edges) - 1, len(_FACTORS)), dtype=np.uint64)
    for j, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[:, j] = np.minimum.reduceat(key * factor + shift, edges[:-1])
    return out


def _sketcher(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            key, edges = distinct_shingles(find_words(rows.column(1)), width)
            size = np.diff(edges)
            some = np.flatnonzero(size)
            bands = np.zeros((rows.num_rows, BANDS), dtype=np.uint64)
            sign = np.zeros((rows.num_rows, BANDS * ROWS), dtype=np.uint8)
            whole = np.zeros(rows.num_rows, dtype=np.uint64)
            if len(some):
                starts = np.append(edges[some], edges[-1])
                low = hash_minima(key, starts)
                bands[some] = np.arange(BANDS, dtype=np.uint64)
                for r in range(ROWS):
                    bands[some] = mix(bands[some] + low[:, r::ROWS])
                sign[some] = (mix(low) >> np.uint64(56)).astype(np.uint8)
                whole[some] = np.add.reduceat(mix(key), starts[:-1])
            yield pa.record_batch([
                rows.column(0),
                pa.array(size, pa.int64()),
                pa.array(whole.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(rows.num_rows + 1) * (BANDS * ROWS // 8), pa.int32()), pa.array(sign.view(np.int64).ravel())),
            ], ["doc_id", "n_shingles", "whole", "bands", "sign"])

    return run


def _confirmer(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(iter([batch]), "text_a"):
                (a, at), (b, bt) = (distinct_shingles(find_words(rows.column(c)), width) for c in (2, 3))
                linked = []
                for i in range(rows.num_rows):
                    x, y = a[at[i] : at[i + 1]], b[bt[i] : bt[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield pa.record_batch(rows.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _common(key: np.ndarray, edges: np.ndarray, columns: int = 4096) -> np.ndarray:
    """Number of keys that each two sets have in common."""
    doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    _, column, seen = np.unique(key, return_inverse=True, return_counts=True)
    doc, column = doc[seen[column] > 1], column[seen[column] > 1]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    common = np.zeros((len(edges) - 1,) * 2, dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [first, first + columns])
        held = np.zeros((len(edges) - 1, columns), dtype=np.float32)
        held[doc[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def _block_linker(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, groups = table.column("doc_id").combine_chunks(), table.column("component").to_numpy()
        parts, edges = [], [np.zeros(1, dtype=np.int64)]
        for rows in slices(iter(table.select(["text"]).combine_chunks().to_batches())):
            key, ends = distinct_shingles(find_words(rows.column(0)), width)
            parts.append(key)
            edges.append(ends[1:] + edges[-1][-1])
        edges = np.concatenate(edges)
        common, size = _common(np.concatenate(parts), edges), np.diff(edges)
        linked = (common > 0) & (100 * common >= percent * (size[:, None] + size - common)) & (groups[:, None] < groups)
        a, b = np.nonzero(linked)
        return pa.table([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    return run


def _links_in_blocks(large: DataFrame, docs: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links between different components in large buckets (``band``, ``n`` members, ``m``)."""
    ids = small_side(scratch.save(large.select("m.doc_id").distinct(), "large-ids"))
    blocks = F.ceil(2 * F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("m.doc_id"), blocks).cast("int")
    cells = large.select("band", "m.doc_id", "m.component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cells = cells.join(docs.join(ids, "doc_id", "left_semi"), "doc_id").groupBy("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return scratch.save(cells.applyInArrow(_block_linker(width, percent), f"a {id_type}, b {id_type}"), "block-links")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and minima of two sets allow the wanted similarity.

    ``sign`` holds one byte of each minimum, eight to a long.  Bytes of different
    minima differ in four bits on average, so the differing bits tell how many do.
    """
    differing = F.lit(0)
    for i in range(BANDS * ROWS // 8):
        differing = differing + F.bit_count(F.col(f"{a}.sign")[i].bitwiseXOR(F.col(f"{b}.sign")[i]))
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (100 * small >= percent * large) & (differing <= 4 * BANDS * ROWS * (1 - percent / 100 + SLACK))


def _confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """The pairs whose full texts are similar enough."""
    few = small_side(pairs)
    with_a = few.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    ids = small_side(scratch.save(pairs.select("b").distinct(), f"{name}-ids"))
    others = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(ids, "b", "left_semi")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = with_a.join(others, "b").select("a", "b", "text_a", "text_b")
    return scratch.save(read.mapInArrow(_confirmer(width, percent), f"a {id_type}, b {id_type}"), f"{name}-links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether it is that one).

    A text with fewer than ``width`` words has its whole sequence as its only
    shingle.  A text without words, or NULL, is linked with nothing.  Rows that
    share an id count as one document with several texts.  A row without an id
    is linked with nothing, has no ``component_id`` and is kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = scratch.save(
        docs.mapInArrow(_sketcher(width), f"doc_id {id_type}, n_shingles long, whole long, bands array<long>, sign array<long>"), "sketches"
    )
    named = sketches.where("doc_id is not null and n_shingles > 0")
    firsts = named.groupBy("n_shingles", "whole").agg(F.min("doc_id").alias("first"))
    copies = scratch.save(
        named.select("doc_id", "n_shingles", "whole").join(firsts, ["n_shingles", "whole"]).where("doc_id != first").select("doc_id", "first", "n_shingles", "whole"), "copies"
    )
    single = named.join(copies, ["doc_id", "n_shingles", "whole"], "left_anti")
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("band")
    buckets = scratch.save(banded.join(shared, "band").distinct(), "buckets")
    signs = single.select("doc_id", "n_shingles", "sign")
    links = copies.select("doc_id", "first").toDF("a", "b")
    groups = None
    for k in range(HUB_ROUNDS + 1):
        members = buckets.withColumn("component", F.col("doc_id"))
        if groups is not None:
            members = buckets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
                "band", "doc_id", F.coalesce("component", "doc_id").alias("component")
            )
            still_open = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
            members = members.join(still_open.select("band"), "band")
        members = scratch.save(members.join(signs, "doc_id").select("band", F.struct("doc_id", "component", "n_shingles", "sign").alias("m")), f"open-{k}")
        if k < HUB_ROUNDS:  # the first hub is the smallest id, later ones are any
            order = F.col("m.doc_id") if k == 0 else F.xxhash64("m.doc_id", F.lit(k))
            hubs = members.groupBy("band").agg(F.min_by("m", order).alias("hub"))
            apart = F.col("m.component") != F.col("hub.component")
        else:
            sizes = scratch.save(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE), "large")
            large = members.join(small_side(sizes), "band")
            links = links.unionByName(_links_in_blocks(large, docs, width, percent, scratch))
            members = members.join(small_side(sizes), "band", "left_anti")
            hubs = members.select("band", F.col("m").alias("hub"))
            apart = F.col("m.component") < F.col("hub.component")
        met = members.alias("x").join(hubs.alias("y"), (F.col("x.band") == F.col("y.band")) & apart & _alike("m", "hub", percent))
        pairs = met.select(F.least("m.doc_id", "hub.doc_id").alias("a"), F.greatest("m.doc_id", "hub.doc_id").alias("b")).distinct()
        pairs = scratch.save(pairs, f"pairs-{k}")
        if k < HUB_ROUNDS and pairs.isEmpty():
            continue
        links = links.unionByName(_confirm(pairs, docs, width, percent, scratch, f"round-{k}"))
        groups = connected_components(links, scratch, f"groups-{k}")
        links = groups.toDF("a", "b")  # says the same as all links so far, in fewer rows
    if groups is None:
        groups = connected_components(links, scratch, "groups")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller id; all columns stay."""
    scratch = Scratch(docs.sparkSession, "kept-documents")
    groups = near_duplicate_groups(docs, width, percent)
    dropped = scratch.save(groups.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct(), "dropped")
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
