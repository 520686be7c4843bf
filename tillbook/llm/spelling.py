"""Group the spelling variants of words: exact neighbours within one letter, and the form that each one goes back to.

Every word is a path in a forward trie and, read from its end, in a reversed one.  The
nodes of both are numbered, so a word with a gap is a pair of integers: the node of what
stands before the gap and the node of what follows.  A word has one gap between any two
letters and one in place of each letter.  Two words that differ in one letter share the
gap in that letter's place; a word with one letter more shares that letter's gap with a gap
between two letters of the shorter word.  So all words that share a pair are neighbours, and no
two other words are.  A pair is shared by at most one word for each letter there is, and one more.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch
from tillbook.llm.words import slices

LEAST_LENGTH, LEAST_COUNT = 5, 3
# One run of letters in so many, drawn by document and run, loses a letter: made-up slips on top of the texts' own.
SLIPS = 97
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Distinct words that a task holds before it passes their counts on.
HELD = 400_000


def words_of(doc_id: object, text: str, slips: int = SLIPS) -> Counter[str]:
    """Runs of letters in a text, A-Z in lower case, with one letter missing from one run in ``slips``."""
    found: Counter[str] = Counter()
    start = zlib.crc32(b"%s:" % ("" if doc_id is None else str(doc_id)).encode())
    for run, times in Counter(LETTERS.findall(text.encode().lower().decode())).items():
        drawn = zlib.crc32(run.encode(), start)
        if drawn % slips == 0:
            at = drawn % len(run)
            run = run[:at] + run[at + 1 :]
        found[run] += times
    return found


def _counter(slips: int, least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for rows in slices(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                for word, times in words_of(doc_id, text or "", slips).items():
                    if len(word) >= least_length:
                        held[word] += times
            if len(held) > HELD:
                yield counts()
                held.clear()
        yield counts()

    return run


def _path(word: str) -> list[bytes]:
    """A name for each node on the way of a word down the trie, the root first.

    Names are 128-bit digests, which take the same space at any depth.
    """
    way = blake2b(digest_size=16)
    nodes = [way.digest()]
    for letter in word:
        way.update(letter.encode())
        nodes.append(way.digest())
    return nodes


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and place of all nodes of each word; in the reversed trie the place is that of the suffix."""
    for batch in batches:
        for some in (batch.slice(at, 2000) for at in range(0, batch.num_rows, 2000)):
            ids, back, places, nodes = [], [], [], []
            for i, word in zip(*(c.to_pylist() for c in some.columns), strict=True):
                size = len(word) + 1
                ids += [i] * (2 * size)
                back += [False] * size + [True] * size
                places += [*range(size), *range(size - 1, -1, -1)]
                nodes += _path(word) + _path(word[::-1])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(back, pa.bool_()), pa.array(places, pa.int32()), pa.array(nodes, pa.binary())], ["id", "back", "place", "name"])


def _gaps(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Every word with each of its gaps, as the numbers of the nodes before and after it.

    ``whole`` marks gaps between letters.  ``last`` marks the gap of a letter that isn't followed by
    its like: taking any letter out of "ee" gives the same word, which is to count once.
    """
    steps = scratch.save(words.select("id", "word").mapInArrow(_paths, "id long, back boolean, place int, name binary"), "steps")
    nodes = scratch.save(steps.select("back", "name").distinct().withColumn("node", F.monotonically_increasing_id()), "nodes")
    on_way = steps.join(nodes, ["back", "name"]).groupBy("id")
    side = lambda back: F.array_sort(F.collect_list(F.when(F.col("back") == back, F.struct("place", "node"))))["node"]
    ways = on_way.agg(side(False).alias("left"), side(True).alias("right")).join(words.select("id", F.split("word", "").alias("letters")), "id")
    ways = scratch.save(ways, "ways")
    between = ways.select("id", F.explode(F.arrays_zip("left", "right")).alias("gap")).select(
        "id", "gap.left", "gap.right", F.lit(True).alias("whole"), F.lit(False).alias("last")
    )
    places = F.transform(
        F.sequence(F.lit(0), F.size("left") - 2),
        lambda i: F.struct(
            F.get("left", i).alias("left"), F.get("right", i + 1).alias("right"),
            (~F.get("letters", i).eqNullSafe(F.get("letters", i + 1))).alias("last"),
        ),
    )
    skipped = ways.where(F.size("left") > 1).select("id", F.explode(places).alias("gap")).select("id", "gap.left", "gap.right", F.lit(False).alias("whole"), "gap.last")
    return between.unionByName(skipped)


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """For each ``id`` of ``words`` with a near word: the number of near words and the smallest id among them."""
    member = F.struct("id", "whole", "last")
    shared = _gaps(words, scratch).groupBy("left", "right").agg(F.collect_list(member).alias("all")).where(F.size("all") > 1)
    one = shared.select("all", F.explode("all").alias("x"))
    count = lambda test: F.size(F.filter("all", test))
    near = F.when(F.col("x.whole"), count(lambda m: m["last"])).otherwise(
        count(lambda m: ~m["whole"]) - 1 + F.when(F.col("x.last"), count(lambda m: m["whole"])).otherwise(0)
    )
    first = F.array_min(F.transform(F.filter("all", lambda m: m["id"] != F.col("x.id")), lambda m: m["id"]))
    return one.select("x.id", near.alias("near"), first.alias("first")).groupBy("id").agg(F.sum("near").alias("n_near"), F.min("first").alias("first"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """The last form on the way from each ``id`` to its ``up``, and on; every round doubles the steps taken."""
    now, step = forms, 0
    while True:
        further = now.select(F.col("id").alias("up"), F.col("up").alias("next"))
        now = scratch.save(now.join(further, "up", "left").select("id", F.coalesce("next", "up").alias("up"), F.isnotnull("next").alias("moved")), f"roots-{step}")
        if now.where("moved").isEmpty():
            return now.select("id", F.col("up").alias("root_id"))
        now, step = now.drop("moved"), step + 1


def spelling_variants(docs: DataFrame, slips: int = SLIPS, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with their number of near words and the form they are probably a variant of.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are runs of letters
    (``words_of``) of at least ``least_length`` letters, found at least ``least_count`` times.
    Two words are near if one inserted, deleted or replaced letter turns one into the other.

    Returns one row per word: ``word``; ``form``, its most frequent near word (the first in
    code-point order if several are) if that is found at least twice as often, else NULL;
    ``root``, the last word that following the forms leads to (the word itself without one);
    ``n``, how often the word is found; ``n_near``; and ``form_n``, the ``n`` of the form.
    A NULL text has no words, and a NULL ``doc_id`` counts as empty.  Repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    found = docs.select("doc_id", "text").mapInArrow(_counter(slips, least_length), "word string, n long")
    found = scratch.save(found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "found")
    order = [F.col("n").desc(), F.col("word")]
    # Ids follow the order in which words are preferred as forms, so the best near word is the one with the smallest id.
    words = scratch.save(found.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "words")
    near = scratch.save(near_words(words, scratch), "near")
    names = words.select(F.col("id").alias("first"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = words.join(near, "id", "left").join(names, "first", "left").withColumn("varies", F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False)))
    judged = scratch.save(judged, "judged")
    roots = _roots(judged.where("varies").select("id", F.col("first").alias("up")), scratch)
    roots = roots.join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return judged.join(roots, "id", "left").select(
        "word", F.when(F.col("varies"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("varies"), F.col("form_n")).alias("form_n"),
    )
