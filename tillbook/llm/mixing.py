"""Mix sources of text to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
limit.  A document's virtual finish time is the number of words its source has
sent up to and with it, divided by the source's target.  The mix takes
documents in the order of their finish times, over all sources, until the total
budget is used up, so that each source gets its share within a document.

Only ids, sources and sizes are shuffled.  Since a source's documents are taken
in order, a source's last one tells for every other whether it is taken, and
texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side
from tillbook.operators.ordered import number_rows, sorted_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# A source's queue is summed in this many parts, so that one with a third of all rows is no single task's work.
PARTS = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, scratch: Scratch, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt out by weight, no source above ``repeats`` times its size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Weights go to the
    sources in code-point order, NULL last, and repeat.  What a capped source
    can't take goes to the others by weight: all of those get the same ``level``
    per unit of weight, which rises until the total is dealt out.
    """
    rank = number_rows(sizes, ["source"], "rank", unique=True)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = scratch.save(rank.select("source", "source_size", weight.alias("weight")), "weights")
    most = F.col("source_size") * float(repeats)
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * min(share, float(repeats))
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("weight") * level >= most
        taken, open_weight = ranked.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        before, level = level, max(level, (total - (taken or 0.0)) / open_weight)
    return ranked.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0
) -> DataFrame:
    """Add to ``docs`` how much of each document the mix takes.

    Takes ``doc_id``, ``text`` and ``source``; all columns stay.  Adds ``size`` (words
    of the text), ``source_size``, ``target`` (words wanted from its source) and
    ``taken``: 0 or a multiple of ``size`` up to ``repeats``.  The mix holds ``share``
    times the words of all texts.  The order depends on ids, texts and ``seed``
    alone, so reruns agree.  A NULL text has size 0; a NULL source is a source.
    Exact copies of a row, id included, are taken together.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = scratch.save(docs.select("source", draw.alias("_draw"), word_count().alias("size")), "sizes")
    sizes = scratch.save(slim.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = scratch.save(source_targets(sizes, scratch, weights, share, repeats), "targets")

    part = F.shiftright("_draw", 64 - PARTS.bit_length() + 1)
    queued = slim.where("size > 0").withColumn("_part", part)
    sums = queued.groupBy("source", "_part").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_part").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0)
    sent = queued.withColumn("_sent", F.sum("size").over(within)).join(sums, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
    aimed = small_side(targets.withColumnRenamed("source", "_t"))
    items = (
        sent.join(aimed, F.col("source").eqNullSafe(F.col("_t")))
        .withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("_finish", (F.col("_round") * F.col("source_size") + F.col("_before") + F.col("_sent")) / F.col("target"))
        .select("source", "_draw", "_round", "size", "_finish")
    )
    queue = sorted_checkpoint(items, ["_finish", "source", "_round", "_draw"])
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    here = F.spark_partition_id()
    room, cut = budget, None
    for p, size in sorted(queue.groupBy(here.alias("p")).agg(F.sum("size")).collect()):
        if size > room:
            cut = p
            break
        room -= size
    if cut is None:
        taken = queue
    else:
        line = Window.orderBy("_finish", "source", "_round", "_draw").rowsBetween(Window.unboundedPreceding, 0)
        last = queue.where(here == cut).withColumn("_run", F.sum("size").over(line)).where(F.col("_run") <= room + 0.5).drop("_run")
        taken = queue.where(here < cut).unionByName(last)
    ends = taken.groupBy(F.col("source").alias("_s")).agg(F.max(F.struct("_round", "_draw")).alias("_last"))
    ends = scratch.save(targets.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left").select(F.col("source").alias("_source"), F.col("source_size").alias("_size"), F.col("target").alias("_target"), "_last"), "ends")
    times = F.coalesce(F.col("_last._round") + (draw <= F.col("_last._draw")).cast("long"), F.lit(0))
    return (
        docs.join(small_side(ends), F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("size", word_count())
        .withColumn("taken", F.col("size") * times)
        .select(*[F.col(c) for c in docs.columns if c not in ("size", "source_size", "target", "taken")], "size", F.col("_size").alias("source_size"), F.col("_target").alias("target"), "taken")
    )
