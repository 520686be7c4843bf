"""Remove lines that repeat an earlier line of the corpus, exactly or within a few edits.

Near-equal lines are found by segments: if two lines differ by at most ``edits``
single-character edits and one is cut into ``edits + 1`` segments, at least one
segment stands unchanged in the other, at a place and in a line length that the
number of edits bounds.  Lines are therefore indexed by their segments, and
each line looks up only the substrings that can match a segment of a line of
its own length or up to ``edits`` shorter.  Lines that share such a key are
compared by the banded edit distance until an earlier neighbour is found.

All of it is built-in column functions.  Lines travel as hashes; only the texts of
lines that share a key are shuffled, unless the tables joined to texts have
grown beyond a checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch, small_side

EDITS = 2
# Shorter lines count as repeated only if they are equal: two edits turn most short words into each other.
LEAST_FUZZY = 20
BLANKS = " \t\n\v\f\r"


def _segment(line: str, length: Column, i: int, edits: int, shift: Column | int = 0) -> Column:
    """Segment ``i`` of a line of ``length``, or the text at its place moved by ``shift`` in another line."""
    start = F.floor(length * i / (edits + 1)).cast("int")
    end = F.floor(length * (i + 1) / (edits + 1)).cast("int")
    return F.xxhash64(length, F.lit(i), F.substring(F.col(line), start + 1 + shift, end - start))


def _line_keys(edits: int) -> Column:
    """The line's own segments, then the substrings that can equal a segment of a line shorter by 0 to ``edits`` characters."""
    own = [_segment("line", F.col("length"), i, edits) for i in range(edits + 1)]
    looked_up = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            looked_up += [_segment("line", F.col("length") - shorter, i, edits, shift) for shift in range(low, high + 1) if shorter or shift]
    return F.array(*own, *looked_up)


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(BLANKS)) != ""


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: the row it is in, its place, its hash; ``at`` orders all lines of the corpus."""
    return (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(_has_word(F.col("line")))
        .select(F.xxhash64("line").alias("hash"), F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row", "place").alias("at"), "line")
    )


def _near_lines(first: DataFrame, edits: int, scratch: Scratch) -> DataFrame:
    """Hashes of lines that lie within ``edits`` edits of a line that stands earlier."""
    sized = first.withColumn("length", F.length("line")).where(F.col("length") >= max(LEAST_FUZZY, edits + 1))
    keyed = scratch.save(sized.select("hash", _line_keys(edits).alias("keys")), "line-keys")
    keys = keyed.select("hash", F.posexplode("keys").alias("i", "key"))
    # Most keys belong to one line alone, so texts are fetched only for the lines that share one.
    shared = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.min("i").alias("i"))
    shared = scratch.save(shared.where((F.col("low") != F.col("high")) & (F.col("i") <= edits)).select("key"), "shared-keys")
    met = keys.join(small_side(shared), "key", "left_semi").groupBy("key", "hash").agg((F.min("i") <= edits).alias("own"))
    met = scratch.save(met, "met")
    ids = small_side(scratch.save(met.select("hash").distinct(), "met-lines"))
    texts = first.join(ids, "hash", "left_semi").select("hash", "at", "line").dropDuplicates(["hash"])
    placed = scratch.save(met.join(texts, "hash"), "placed")
    # A line needs one earlier neighbour, so the search for it ends with the first and lists no pairs.
    earlier = (F.col("x.key") == F.col("y.key")) & (F.col("y.at") < F.col("x.at")) & (F.col("x.own") | F.col("y.own"))
    near = F.levenshtein("x.line", "y.line", edits) >= 0
    return placed.alias("x").join(placed.alias("y"), earlier & near, "left_semi").select("hash").distinct()


def _copies(lines: DataFrame, repeated: DataFrame, share: float, scratch: Scratch) -> DataFrame:
    """Rows whose common lines with one earlier row are at least ``share`` of the characters in the different lines of both."""
    held = scratch.save(lines.select(F.col("at.row").alias("row"), "hash", F.length("line").cast("long").alias("chars")).distinct(), "held")
    sizes = scratch.save(held.groupBy("row").agg(F.sum("chars").alias("size")), "sizes")
    together = held.join(small_side(repeated), "hash").groupBy("row", F.col("first.row").alias("other")).agg(F.sum("chars").alias("common"))
    together = together.where("row != other").join(sizes, "row").where(F.col("common") >= share * F.col("size")).drop("size")
    other = sizes.withColumnRenamed("row", "other")
    return together.join(other, "other").where(F.col("common") >= share * F.col("size")).select("row").distinct()


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, spare: float | None = None) -> DataFrame:
    """Take out each line that equals an earlier line, or lies within ``edits`` edits of one.

    Lines are the parts of ``text`` between line feeds; earlier means a smaller
    ``doc_id`` (NULL last), or further up in the same text.  The comparison is with
    the corpus as given, so a line also goes if the earlier one goes itself.
    Lines without a word stay.  All columns and rows stay; ``n_lines`` (lines with a
    word) and ``n_removed`` are added.  A NULL text stays NULL and has no lines.
    Exact copies of a row, id included, are treated alike.

    ``spare`` leaves copies whole, for a later step that drops documents: texts that have
    this share of their characters in lines that one earlier text has too, measured by either text.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    lines = _lines(docs)
    repeated = lines.groupBy("hash").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("hash", "first")
    repeated = scratch.save(repeated, "repeated")
    first = lines.join(small_side(repeated), "hash", "left").where("first is null or at = first").select("hash", "at", "line")
    near = _near_lines(first, edits, scratch).withColumn("near", F.lit(True))
    marked = scratch.save(repeated.join(near, "hash", "full").select("hash", "first", F.coalesce("near", F.lit(False)).alias("near")), "marked")
    row, lost = (name + "_" * max(map(len, docs.columns)) for name in ("row", "lost"))  # no column has such long names
    gone = lines.join(small_side(marked), "hash").where("near or at != first")
    gone = gone.groupBy(F.col("at.row").alias(row)).agg(F.collect_set("at.place").alias(lost))
    if spare is not None:
        copies = scratch.save(_copies(lines, repeated, spare, scratch), "copies")
        gone = gone.join(small_side(copies), F.col(row) == F.col("row"), "left_anti")
    gone = scratch.save(gone, "removed")
    pieces = F.split("text", "\n")
    kept = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains(lost, i)), "\n")
    return (
        docs.withColumn(row, F.xxhash64("doc_id", "text"))
        .join(small_side(gone), row, "left")
        .withColumn("n_lines", F.coalesce(F.size(F.filter(pieces, _has_word)), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size(lost), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(kept))
        .select(*[F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed")
    )
