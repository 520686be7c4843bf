"""Operations over a global row order, done in parallel.

A global ``row_number()`` or running maximum with no partition key runs in one
task.  Here the rows are range-partitioned on the ordering key and the result
is checkpointed to the shared checkpoint folder, which fixes each row's
partition and position.  One small job then counts (or maximises) per
partition; the per-partition offsets (one value per partition) finish the job
without moving the rows again.

Identical rows are collapsed to one row with a copy count before the sort and
expanded afterwards in bounded chunks, so a value repeated in a third of the
table still spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.session import checkpoint_root

# Largest number of identical rows expanded by one generated row.
COPY_CHUNK = 10_000


def _sort_columns(order_by: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def _offsets(per_partition: dict[int, int], n: int) -> list[int]:
    acc, out = 0, []
    for p in range(n):
        out.append(acc)
        acc += per_partition.get(p, 0)
    return out


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
    unique: bool = False,
) -> DataFrame:
    """Add ``id_col`` = start+1, start+2, ... without gaps, in ``order_by`` order.

    Strings in ``order_by`` sort ascending with NULLs last.  Rows that are equal
    in every ordering column get consecutive numbers in an unspecified order.
    With ``unique`` the caller promises the ordering columns identify a row,
    which skips the collapsing of identical rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = _partitions(df, partitions)
    cols = df.columns
    sort_cols = _sort_columns(order_by)
    if unique:
        return _add_offsets(_sorted_checkpoint(df, sort_cols, n), id_col, start)
    # Collapse identical rows; partial aggregation keeps a hot row cheap.
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunked = grouped.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / COPY_CHUNK)))
    ).withColumn("_n", F.least(F.lit(COPY_CHUNK).cast("bigint"), F.col("_copies") - F.col("_chunk") * COPY_CHUNK))
    tie_cols = [F.col(c).asc_nulls_last() for c in cols if _orderable(df.schema[c].dataType)]
    ordered = _sorted_checkpoint(chunked, [*sort_cols, *tie_cols, F.col("_chunk")], n)
    expanded = ordered.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n")))).select(*cols)
    return _add_offsets(expanded.checkpoint(eager=True), id_col, start)


def sorted_checkpoint(df: DataFrame, sort_cols: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``sort_cols``, checkpointed to the shared folder.

    The input is kept for the two jobs a range partitioning runs (sampling the
    bounds, then writing), so its plan is computed once.
    """
    checkpoint_root(df.sparkSession)
    return _sorted_checkpoint(df, _sort_columns(sort_cols), _partitions(df, partitions))


def _sorted_checkpoint(df: DataFrame, sort_cols: list[Column], n: int) -> DataFrame:
    kept = df.persist()
    try:
        return kept.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    finally:
        kept.unpersist()


def _add_offsets(fixed: DataFrame, id_col: str, start: int) -> DataFrame:
    """Number the rows of a checkpointed, range-partitioned and sorted frame."""
    counts = {
        r["p"]: r["c"]
        for r in fixed.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()
    }
    nparts = fixed.rdd.getNumPartitions()
    offsets = _offsets(counts, nparts)
    pid = F.spark_partition_id()
    base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return fixed.withColumn(id_col, (F.lit(start).cast("bigint") + base + local + 1).cast("bigint"))


def _orderable(t: T.DataType) -> bool:
    return not isinstance(t, (T.MapType,))


def flag_out_of_order(
    df: DataFrame, seq_col: str, ts_col: str, flag_col: str, partitions: int | None = None
) -> DataFrame:
    """Flag rows whose ``ts`` is earlier than the ``ts`` of some row with a lower ``seq``.

    ``seq`` must be unique.  Rows are range-partitioned and sorted on ``seq``
    and checkpointed; each partition's maximum ``ts`` gives the running
    maximum carried into the next, and a running maximum inside each partition
    finishes the comparison.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = _partitions(df, partitions)
    fixed = _sorted_checkpoint(df, [F.col(seq_col).asc()], n)
    maxima = {
        r["p"]: r["m"]
        for r in fixed.groupBy(F.spark_partition_id().alias("p")).agg(F.max(ts_col).alias("m")).collect()
    }
    nparts = fixed.rdd.getNumPartitions()
    carried: list = []
    running = None
    for p in range(nparts):
        carried.append(running)
        m = maxima.get(p)
        if m is not None and (running is None or m > running):
            running = m
    ts_type = fixed.schema[ts_col].dataType
    before = F.element_at(F.array(*[F.lit(None if c is None else c.isoformat(sep=" ")).cast(ts_type) for c in carried]), F.col("_p") + 1)
    within = Window.partitionBy("_p").orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.col(ts_col) < F.greatest(before, F.max(ts_col).over(within)), F.lit(False))
    return fixed.withColumn("_p", F.spark_partition_id()).withColumn(flag_col, late).drop("_p")
