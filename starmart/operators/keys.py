"""Dense, repeatable surrogate keys without sending every row to one task.

A global ``row_number()`` over an unpartitioned window moves all rows into one task. Instead
the rows are range-partitioned and sorted by a total order; each sorted partition is a
contiguous run of that order, so a row's global rank is the number of rows in earlier
partitions plus its position inside its own partition. Only one count per partition (a table
as small as the partition count) is combined centrally and broadcast back.

Because the key is the rank in a strict total order, it does not depend on how the input
was partitioned or how many tasks ran: a rerun over the same rows gives the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.store import checkpoint, stored

# monotonically_increasing_id() puts the partition index above bit 33.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _asc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def _offsets(counts: DataFrame, start: int) -> DataFrame:
    """The first key of each ``_part``, given the number ``_n`` of its keys. One row per partition of
    the sorted data: small and bounded by the partition count."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.lit(start)).alias("_offset"))


def with_first_key(
    df: DataFrame, name: str, size: str, order_by: Sequence[str], parts: int, start: int = 0
) -> DataFrame:
    """Number rows that each stand for ``size`` keys: ``name`` is the first key of a row, and the next
    row in ``order_by`` order goes on behind its last. ``part``, from 0 to ``parts`` - 1, names the range
    of that order that a row lies in."""
    ranges = df.repartitionByRange(parts, *[_asc(c) for c in order_by])
    ordered = stored(ranges.sortWithinPartitions(*[_asc(c) for c in order_by]).withColumn("_pos", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_pos"), _ROW_BITS).cast("int"))
    offsets = _offsets(ordered.groupBy("_part").agg(F.sum(size).alias("_n")), start)
    earlier = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    within = ordered.withColumn("_within", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    keyed = within.join(F.broadcast(offsets), "_part")
    return keyed.select((F.col("_offset") + F.col("_within")).alias(name), F.col("_part").alias("part"), *df.columns)


def with_dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    start: int = 0,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must be a strict total order over the rows (for distinct rows, all their
    columns). The result comes back in range partitions, each in ascending key order, so it
    can be written in key order without another sort.
    """
    ordered = df.orderBy(*[_asc(c) for c in order_by]).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # Freeze the sorted partitions: both the counts and the numbering must see the same
    # partition boundaries, and a checkpoint also survives lost executors.
    ordered = checkpoint(ordered)
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    offsets = _offsets(ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")), start)
    keyed = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    key = (F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_ROW_MASK))).alias(name)
    # The broadcast join streams the sorted partitions through in order, so each partition
    # still holds a contiguous, ascending run of keys.
    return keyed.select(key, *[F.col(c) for c in df.columns])
