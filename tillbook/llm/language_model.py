"""Score texts with a hierarchical Pitman-Yor language model.

Every word of the training texts has a restaurant, whose customers are the words
that follow it; a text's first word follows the edge of a text.  Everyone at a
table eats the same dish, the next word.  Each table sends one customer to the
parent that all contexts share, whose own tables are served evenly from the
vocabulary and one unknown word.  What follows an unknown word is up to the parent.

Seats are drawn by Gibbs sampling.  Given the number of tables in each restaurant
and the parent's probability of each word, the seating of one word in one restaurant
doesn't depend on any other, so Spark seats all pairs of words in parallel.

Most pairs occur once in all texts.  Such a pair has one table if its text is a
training text and none if not, so no table has a row for it; the same goes for words.
A word has as many customers as it has occurrences, so its totals are those less what
its repeated pairs save in tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillbook.llm.scratch import Scratch, small_side
from tillbook.llm.words import find_words, mix, slices

SWEEPS, SAMPLES = 2, 4
STRENGTH = 1.0
# Stands for the edge of a text: the last token of each, and what the first one follows.
EDGE = np.uint64(0x5E4D_0F7E_C7ED_0001)
# The context of a word that is counted by itself.
ANY = np.uint64(0)
# Distinct pairs that a task holds before it passes their counts on.
HELD = 2_000_000
# Bytes of text in a group of documents, and behind the pairs of one bucket.
GROUP_BYTES = 8_000_000
# Pairs are counted, and documents scored, in so many turns; each removes its shuffle files.
COUNT_TURNS, SCORE_TURNS = 2, 4


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, key and context of all tokens: the words of each text, then its end."""
    words = find_words(column)
    ends = np.cumsum(words.counts)
    key = np.insert(words.key, ends, EDGE)
    return np.insert(words.doc, ends, np.arange(words.docs)), key, np.append(EDGE, key[:-1])


def _pair(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix(mix(context) + word)


def _in_buckets(pair: np.ndarray, buckets: int, /, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the values of its pairs in lists; ``pair`` is sorted, and a bucket is a range of it."""
    bucket = (pair // np.uint64(2**64 // buckets + 1)).astype(np.int32)
    new = np.flatnonzero(np.diff(bucket, prepend=-1))
    offsets = pa.array(np.append(new, len(pair)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c.view(np.int64) if c.dtype == np.uint64 else c)) for c in columns.values()]
    return pa.record_batch([pa.array(bucket[new]), *lists], ["bucket", *columns])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """All values in the lists of a column; keys are unsigned."""
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.view(np.uint64) if column in ("pair", "word", "context") else values


def _order(pair: np.ndarray) -> np.ndarray:
    """What ``argsort`` returns, several times faster: places are sorted along with the first bits of their keys."""
    bits = np.uint64(len(pair).bit_length())
    order = np.sort((pair >> bits << bits) | np.arange(len(pair), dtype=np.uint64))
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    near = pair[order]
    return order if np.all(near[1:] >= near[:-1]) else order[np.argsort(near, kind="stable")]


def _distinct(pair: np.ndarray) -> np.ndarray:
    pair = np.sort(pair)
    return pair[np.flatnonzero(np.diff(pair, prepend=~pair[:1]))]


def _sums(pair: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each distinct pair stands first in sorted order, and its summed counts."""
    order = _order(pair)
    new = np.flatnonzero(np.diff(pair[order], prepend=~pair[order[:1]]))
    return order[new], *(np.add.reduceat(n[order], new, dtype=n.dtype) if len(new) else n for n in counts)


def _count(buckets: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each word occurs, by itself and after each context: ``n`` in training texts, ``seen`` in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            pair, word, context, n, seen = (np.concatenate(x) for x in zip(*held, strict=True))
            at, n, seen = _sums(pair, n, seen)
            return pair[at], word[at], context[at], n, seen

        def rows(pair: np.ndarray, word: np.ndarray, context: np.ndarray, n: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
            return _in_buckets(pair, buckets, word=word, context=context, n=n, seen=seen)

        for texts in slices(batches):
            doc, key, context = _tokens(texts.column(0))
            train = ~texts.column(1).to_numpy(zero_copy_only=False).astype(bool)[doc]
            for after in (context, np.full(len(key), ANY)):
                pair = _pair(key, after)
                now = np.flatnonzero(pair % np.uint64(COUNT_TURNS) == turn)
                held.append((pair[now], key[now], after[now], train[now].astype(np.int32), np.ones(len(now), np.int32)))
            if sum(len(h[0]) for h in held) > 2 * HELD:
                held = [merged()]
                if len(held[0][0]) > HELD:
                    yield rows(*held.pop())
        if held:
            yield rows(*merged())

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """The pairs of a bucket that a training text holds and that occur again, there or elsewhere.

    Of those that occur once, in a training text, only the number is told, in a row without a word.
    """
    word, context = _flat(table, "word"), _flat(table, "context")
    at, n, seen = _sums(_pair(word, context), _flat(table, "n").astype(np.int64), _flat(table, "seen").astype(np.int64))
    word, context = word[at], context[at]
    kept, once = (n > 0) & (seen > 1), (n > 0) & (seen == 1)
    alone = [np.count_nonzero(once & (context == ANY)), np.count_nonzero(once & (context != ANY))]
    return pa.table({
        "word": pa.concat_arrays([pa.array(word[kept].view(np.int64)), pa.nulls(2, pa.int64())]),
        "context": np.append(context[kept].view(np.int64), [0, 1]), "n": np.append(n[kept], alone),
    })


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by customers who all eat one dish, seated one by one; ``pull`` is the weight of a new table.

    After 32 customers they are seated in groups that double, since the chances hardly change within one.
    """
    tables = (customers > 0).astype(np.float64)
    seated, group = 1, 1
    while True:
        left = np.flatnonzero(customers > seated)
        if not len(left):
            return tables
        new = pull[left] / (pull[left] + seated + (group - 1) / 2 - discount * tables[left])
        tables[left] += rng.binomial(np.minimum(group, customers[left] - seated).astype(np.int64), np.clip(new, 0, 1))
        seated += group
        group = 1 if seated < 32 else seated


def _seated(rows: DataFrame, discount: float) -> DataFrame:
    """Add ``tables``, the average number that ``n`` customers take if a new table has the weight ``pull``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, pull = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("n", "pull"))
                rng = np.random.default_rng(batch.column(0)[0].as_py() % 2**31)
                tables = (n > 0).astype(np.float64)
                more = np.flatnonzero(n > 1)
                tables[more] = sum(seat(n[more], pull[more], discount, rng) for _ in range(SAMPLES)) / SAMPLES
                yield pa.record_batch([*batch.columns, pa.array(tables)], [*batch.schema.names, "tables"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("tables", DoubleType())]))


def _discount(once: int, twice: int) -> float:
    """The usual estimate from the numbers of entries seen once and twice."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _seen(column: str) -> list[Column]:
    return [F.count_if(F.col(column) == times) for times in (1, 2)]


def _totals(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``guests`` that each word sends to the parent, and the tables ``taken`` in its own restaurant."""
    saved = F.sum(F.col("n") - F.col("tables"))
    less = lambda c: F.col("count") - F.coalesce(F.col(c), F.lit(0.0))
    by_word, by_context = pairs.groupBy("word").agg(saved.alias("as_word")), pairs.groupBy(F.col("context").alias("word")).agg(saved.alias("as_context"))
    return words.select("word", "count").join(by_word, "word", "left").join(by_context, "word", "left").select(
        "word", "count", less("as_word").alias("guests"), less("as_context").alias("taken"))


def _pack(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put the rows of the model into lists by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def rows() -> pa.RecordBatch:
            word, context, n, tables, parent = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
            pair = _pair(word.view(np.uint64), context.view(np.uint64))
            order = _order(pair)
            held.clear()
            return _in_buckets(pair[order], buckets, pair=pair[order], n=n[order], tables=tables[order], parent=parent[order])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) > HELD:
                yield rows()
        if held:
            yield rows()

    return run


@dataclass
class Model:
    """What a training text tells of words and pairs.

    ``rows`` has repeated ones, in lists by bucket: a pair's customers and tables; for a word, those of its
    restaurant and the parent's probability.  ``once`` and ``never`` are that probability for words without a row.
    """

    rows: DataFrame
    buckets: int
    tokens: int
    vocabulary: int
    discount: float
    once: float
    never: float


def _learn(docs: DataFrame, buckets: int, scratch: Scratch) -> Model:
    """Count, then seat the customers of all restaurants and the parent in turn."""
    counted = []
    for turn in range(COUNT_TURNS):
        parts = docs.select("text", "held_out").mapInArrow(_count(buckets, turn), "bucket int, word array<long>, context array<long>, n array<int>, seen array<int>")
        counted.append(scratch.save(parts.groupBy("bucket").applyInArrow(_repeated, "word long, context long, n long"), f"pairs-{turn}"))
    counted = reduce(DataFrame.union, counted)
    alone = {r["context"]: r["n"] for r in counted.where("word IS NULL").groupBy("context").agg(F.sum("n").alias("n")).collect()}
    single_words, single_pairs = alone.get(0, 0), alone.get(1, 0)
    # At first each pair has one table.
    pairs = counted.where("word IS NOT NULL AND context != 0").withColumn("tables", F.lit(1.0))
    words = scratch.save(_totals(counted.where("word IS NOT NULL AND context = 0").withColumnRenamed("n", "count"), pairs), "words")
    tokens, vocabulary, *seen = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), *_seen("guests")).first()
    tokens, vocabulary = tokens + single_words, vocabulary + single_words
    once, twice = pairs.agg(*_seen("n")).first()
    upper, lower = _discount(once + single_pairs, twice), _discount(seen[0] + single_words, seen[1])
    even, below = 1 / (vocabulary + 1), float(vocabulary)
    # A single customer always has one table.
    single, pairs = pairs.where("n = 1"), pairs.where("n > 1")

    for sweep in range(SWEEPS + 1):
        pull = F.lit((STRENGTH + lower * below) * even)
        parent = scratch.save(_seated(words.select("word", "count", "taken", F.col("guests").alias("n"), pull.alias("pull")), lower), f"parent-{sweep}")
        guests, below = ((x or 0.0) + single_words for x in parent.agg(F.sum("n"), F.sum("tables")).first())
        rest = (STRENGTH + lower * below) * even
        parent = small_side(parent.select("word", "count", "taken", ((F.col("n") - lower * F.col("tables") + rest) / (STRENGTH + guests)).alias("parent")))
        if sweep == SWEEPS:
            break
        met = pairs.select("word", "context", "n").join(parent.select("word", "parent"), "word").join(parent.select(F.col("word").alias("context"), "taken"), "context")
        pull = (STRENGTH + upper * F.col("taken")) * F.col("parent")
        seated = scratch.save(_seated(met.select("word", "context", "n", pull.alias("pull")), upper).drop("pull"), f"seated-{sweep}")
        words = scratch.save(_totals(words, seated), f"words-{sweep}")
        if sweep:
            scratch.drop(f"seated-{sweep - 1}")
        pairs = seated

    zero = F.lit(0)
    rows = pairs.union(single.select(pairs.columns)).select("word", "context", "n", "tables", zero.cast("double").alias("parent")).union(parent.select("word", zero.cast("long"), "count", "taken", "parent"))
    rows = scratch.save(rows.mapInArrow(_pack(buckets), "bucket int, pair array<long>, n array<long>, tables array<double>, parent array<double>"), "model")
    for old in (f"seated-{SWEEPS - 1}", *(f"pairs-{turn}" for turn in range(COUNT_TURNS))):
        scratch.drop(old)
    return Model(rows, buckets, tokens, vocabulary, upper, (1 - lower + rest) / (STRENGTH + guests), rest / (STRENGTH + guests))


def _wanted(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct words and pairs of a group of documents, by bucket."""

    def run(texts: pa.Table) -> pa.Table:
        pairs = []
        for rows in slices(texts.to_batches()):
            _, key, context = _tokens(rows.column(rows.schema.get_field_index("text")))
            pairs += [_pair(key, context), _pair(key, ANY)]
        pairs = _distinct(np.concatenate(pairs))
        found = _in_buckets(pairs, buckets, pair=pairs)
        return pa.Table.from_batches([found]).add_column(0, "part", texts.column("part").combine_chunks().take(pa.array(np.zeros(found.num_rows, np.int32))))

    return run


def _look_up(wanted: pa.Table, model: pa.Table) -> pa.Table:
    """What the model has on the pairs of one bucket that each group of documents wants."""
    known = _flat(model, "pair")
    order = _order(known)
    known, pair = known[order], _flat(wanted, "pair")
    at = np.searchsorted(known, pair)
    hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == pair) if len(known) else np.zeros(0, np.int64)
    ends = np.cumsum(pc.list_value_length(wanted.column("pair")).to_numpy())
    offsets = pa.array(np.append(0, np.searchsorted(hit, ends)).astype(np.int32))
    at = order[at[hit]]
    values = {"pair": pair[hit].view(np.int64)} | {c: _flat(model, c)[at] for c in ("n", "tables", "parent")}
    return pa.table({"part": wanted.column("part")} | {c: pa.ListArray.from_arrays(offsets, pa.array(v)) for c, v in values.items()})


def _score(model: Model) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums over the tokens of each document of a group, given what the model has on its words and pairs."""
    upper, once, never = model.discount, model.once, model.never
    tokens = model.tokens + 0.5 * (model.vocabulary + 1)

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = _flat(found, "pair")
        order = _order(known)
        # The last entry stands for all that has no row.
        known = np.append(known[order], np.uint64(2**64 - 1))
        n, tables, parent = (np.append(_flat(found, c)[order], 0) for c in ("n", "tables", "parent"))

        def look(pair: np.ndarray) -> np.ndarray:
            order = _order(pair)  # neighbours are found near each other
            at = np.empty(len(pair), np.int64)
            at[order] = np.searchsorted(known, pair[order])
            return np.where(known[at] == pair, at, len(known) - 1)

        done = []
        for rows in slices(texts.to_batches()):
            column = lambda name: rows.column(rows.schema.get_field_index(name))
            doc, key, context = _tokens(column("text"))
            train = ~column("held_out").to_numpy(zero_copy_only=False).astype(bool)[doc]
            word, pair = look(_pair(key, ANY)), look(_pair(key, context))
            none = word == len(known) - 1
            count, taken = np.where(none, train, n[word]), np.where(none, train, tables[word])
            served = np.where(none, np.where(train, once, never), parent[word])
            # The context of a token is the token before it; that of the first is an end.
            customers, taken = np.append(count[-1:], count[:-1]), np.append(taken[-1:], taken[:-1])
            seats = np.where(pair == len(known) - 1, train * (1 - upper), n[pair] - upper * tables[pair])
            chance = (seats + (STRENGTH + upper * taken) * served) / (STRENGTH + customers)
            total = lambda x: np.bincount(doc, x, rows.num_rows)
            done.append(pa.table({
                "doc_id": column("doc_id"), "held_out": column("held_out"), "n_tokens": np.bincount(doc, minlength=rows.num_rows),
                "n_known": total(count > 0).astype(np.int64), "base_score": total(np.log10((count + 0.5) / tokens)), "score": total(np.log10(chance)),
            }))
        return pa.concat_tables(done)

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that aren't held out.

    Takes ``doc_id`` and ``text``; ``held_out`` is a condition on them.  Returns per row
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (of them in the
    vocabulary), ``train_tokens``, ``base_score`` (word frequencies plus a half) and
    ``score``; ``perplexity`` is 10 to the power of minus the score per token.  A NULL
    text has an end only.  Rows that share an id get their mean.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    groups = 2 + (docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // GROUP_BYTES
    model = _learn(docs, groups, scratch)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    score = _score(replace(model, rows=None))
    scored = []
    for turn in range(SCORE_TURNS):
        drawn = F.xxhash64("doc_id", "text")
        texts = docs.where(F.pmod(drawn, F.lit(SCORE_TURNS)) == turn).withColumn("part", F.pmod(F.shiftright(drawn, 8), F.lit(1 + groups // SCORE_TURNS)).cast("int"))
        wanted = texts.groupBy("part").applyInArrow(_wanted(groups), "part int, bucket int, pair array<long>")
        found = wanted.groupBy("bucket").cogroup(model.rows.groupBy("bucket")).applyInArrow(_look_up, "part int, pair array<long>, n array<long>, tables array<double>, parent array<double>")
        scored.append(scratch.save(texts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(score, rows), f"scores-{turn}"))
    scratch.drop("model")
    scored = reduce(DataFrame.union, scored)
    mean = lambda c: F.avg(c).alias(c)
    means = scored.groupBy(F.col("doc_id").alias("_id")).agg(mean("n_tokens"), mean("n_known"), mean("base_score"), mean("score"))
    return scored.select("doc_id", "held_out").join(means, F.col("doc_id").eqNullSafe(F.col("_id"))).select(
        "doc_id", "held_out", F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens").cast("long")).alias("perplexity"),
    )
