"""Benchmark decontamination: find short test items inside long documents.

Containment of a small set in a large one is invisible to MinHash, because
their Jaccard similarity is tiny.  Items are therefore partitioned by size, and
each document is cut into overlapping windows of a matching size for every
partition.  An item that lies in a document then resembles one of its windows,
so that some of ``HASHES`` minima agree.  A window holds at most three times as many
shingles as the item, so an item of which 80 % lie in it is missed once in 100
million times.  Each candidate is confirmed by the exact share of the item's
shingles that the whole document holds.

Items are a stated query set: they are taken in blocks of bounded size, and
every block is compared with all documents in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.words import distinct_shingles, find_words, shingles, slices

HASHES = 64
# Items sent to the executors at once, and the longest run of bytes of their texts.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 20_000_000

_FACTORS = np.random.default_rng(11).integers(1, 2**63, size=HASHES, dtype=np.uint64) | np.uint64(1)


class ItemBlock:
    """Shingle sets of some items and their minima, by size class (the power of two that holds an item's set)."""

    def __init__(self, ids: list, texts: list, width: int):
        words = find_words(pa.array(texts, pa.string()))
        key, edges = distinct_shingles(words, width)
        enough = words.counts >= width
        self.ids = ids
        self.sets = [key[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes = np.diff(edges)
        level = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for c in np.unique(level[enough]):
            items = np.flatnonzero(enough & (level == c))
            tables = []
            for factor in _FACTORS:
                low = np.array([(self.sets[i] * factor).min() for i in items], dtype=np.uint64)
                order = np.argsort(low)
                tables.append((low[order], items[order]))
            self.classes[int(c)] = tables

    def found_in(self, key: np.ndarray, doc: np.ndarray, docs: int, share: float) -> list[tuple[int, int, float]]:
        """(document, item, containment) for shingles ``key`` in text order."""
        if not len(key) or not self.classes:
            return []
        candidates = set()
        edges = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=docs))])
        place = np.arange(len(key)) - edges[doc]
        # Chunks of half a class's size that never cross documents; a window is three neighbouring chunks.
        # The chunks of one class are runs of chunks of the class below.
        levels, finer = [], np.arange(len(key))
        for c in sorted(self.classes):
            at = np.flatnonzero(place % max(1, (1 << c) // 2) == 0)
            owner = doc[at]
            levels.append((self.classes[c], np.searchsorted(finer, at), owner, [owner[k:] == owner[:-k] for k in (1, 2)]))
            finer = at
        for number, factor in enumerate(_FACTORS):
            chunk = key * factor
            for tables, within, owner, joined in levels:
                chunk = np.minimum.reduceat(chunk, within)
                window = chunk.copy()
                for k, same in enumerate(joined, 1):
                    window[:-k] = np.where(same, np.minimum(window[:-k], chunk[k:]), window[:-k])
                low, items = tables[number]
                left = np.searchsorted(low, window, side="left")
                hit = np.flatnonzero(low[np.minimum(left, len(low) - 1)] == window)
                for w in hit.tolist():
                    k = left[w]
                    while k < len(low) and low[k] == window[w]:
                        candidates.add((int(owner[w]), int(items[k])))
                        k += 1
        found = []
        for d in sorted({d for d, _ in candidates}):
            own = np.unique(key[edges[d] : edges[d + 1]])
            for i in sorted(i for e, i in candidates if e == d):
                held = float(np.isin(self.sets[i], own).mean())
                if held >= share:
                    found.append((d, i, held))
        return found


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Items with a text, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item, text in items.select("item_id", "text").where("text is not null").toLocalIterator():
        if ids and (len(ids) >= BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that hold at least ``share`` of the distinct ``width``-word shingles of a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``item_id`` and ``containment`` for each
    pair found, once for each row of a repeated document or item.  NULL or empty
    texts, and items with fewer than ``width`` words, match nothing.
    """
    spark = docs.sparkSession
    types = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, containment double"
    found = spark.createDataFrame([], schema)
    for ids, texts in _blocks(items):
        block = spark.sparkContext.broadcast(ItemBlock(ids, texts, width))

        def search(batches, block=block):
            for rows in slices(batches):
                hits = block.value.found_in(*shingles(find_words(rows.column(1)), width), rows.num_rows, share)
                if hits:
                    at, item, held = zip(*hits, strict=True)
                    named = pa.array([block.value.ids[i] for i in item])
                    yield pa.record_batch([rows.column(0).take(pa.array(at)), named, pa.array(held)], ["doc_id", "item_id", "containment"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaked(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds an item; all columns stay."""
    spark = docs.sparkSession
    for ids, texts in _blocks(items):
        block = spark.sparkContext.broadcast(ItemBlock(ids, texts, width))

        def keep(batches, block=block):
            for rows in slices(batches):
                clean = np.ones(rows.num_rows, dtype=bool)
                words = find_words(rows.column(rows.schema.get_field_index("text")))
                clean[[d for d, _, _ in block.value.found_in(*shingles(words, width), rows.num_rows, share)]] = False
                yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
