"""Surrogate keys: dense, new integer keys above the existing maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.session import materialize


def max_key(existing: DataFrame | None, id_col: str) -> int:
    """Largest key of ``existing`` (0 when there is none)."""
    if existing is None:
        return 0
    value = existing.agg(F.max(id_col).alias("m")).first()["m"]
    return int(value or 0)


def assign_keys(
    new: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str] | None = None,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Give every row of ``new`` a key ``start + 1 ... start + n``.

    A global ``row_number`` would pull all rows into one task. Instead each
    row takes its position inside its partition and each partition adds the
    row count of all partitions before it (a table of one row per partition).
    The positioned rows are checkpointed once, so the counts and the keys come
    from the same copy and appending the rows later cannot change them.

    With ``order_by`` the keys follow that order: the rows are first
    range-partitioned and sorted on it (rows equal in every ``order_by``
    column take consecutive keys in any order), so the keys do not depend on
    the input partitioning. Without it the keys are dense and distinct in no
    declared order, and ``new`` is computed exactly once.
    """
    if order_by:
        order = [F.col(c) if isinstance(c, str) else c for c in order_by]
        # Without an explicit count the shuffle uses the session's partition
        # setting and adaptive execution may merge neighbouring ranges, which
        # keeps partition ids in range order.
        ranged = new.repartitionByRange(partitions, *order) if partitions else new.repartitionByRange(*order)
        ranged = ranged.sortWithinPartitions(*order)
    else:
        ranged = new
    positioned = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    # One row per partition: a bounded broadcast.
    keyed = positioned.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    key = F.lit(start) + F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return keyed.withColumn(id_col, key.cast("long")).drop("_part", "_row", "_offset", "_first")


def ordering(cols: Sequence[str], nulls_first: bool = True) -> list[Column]:
    """Ascending sort expressions over ``cols`` with the given NULL placement."""
    return [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in cols]


# Check SQL (DuckDB): staged authors keyed in the declared order above the existing maximum.

STAGED_AUTHOR_KEYS_SQL = """SELECT (SELECT coalesce(max(author_id), 0) FROM author)
         + row_number() OVER (ORDER BY given_name NULLS FIRST, family_name NULLS FIRST, orc_id NULLS FIRST,
                                       organization NULLS FIRST, run_ts NULLS FIRST, subject NULLS FIRST) AS author_id,
       run_ts, subject, given_name, family_name, organization, orc_id
FROM author_staging"""
