"""Row numbering that stays distributed when one group is huge.

``row_number().over(Window.partitionBy(k).orderBy(...))`` sends every row of
a key to one task, and a window without ``partitionBy`` sends the whole table
to one task. Both break when a single symbol (or the whole ranking) is a large
share of the data. :func:`numbered` gives the same numbers with a range-
partitioned sort instead:

1. sort by ``(group keys, order keys)`` with range partitioning, so a large
   group is spread over many consecutive partitions;
2. tag each row with its partition and its position inside the partition,
   and save that to the shared checkpoint folder so both uses below see the
   same partitioning (range boundaries come from sampling);
3. count rows per ``(partition, group)`` -- at most one row per group plus one
   per partition -- and turn the counts into per-partition offsets;
4. join the offsets back on ``(partition, group)``: the join key contains the
   partition, so a large group stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kurslake.session import require_checkpoint_dir

_PID = "__seq_pid"
_LOC = "__seq_loc"
_FIRST = "__seq_first"
_BEFORE = "__seq_before"
_N = "__seq_n"


def numbered(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the given order.

    ``order_cols`` must make the order total within a group (add a unique
    tie-breaker); otherwise ties are numbered arbitrarily.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    ordered = df.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    tagged = (
        ordered.withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOC, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID, *group_cols).agg(
        F.min(_LOC).alias(_FIRST), F.count(F.lit(1)).alias(_N)
    )
    earlier = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    ) if group_cols else Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        *group_cols,
        _FIRST,
        F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE),
    )
    left = tagged.alias("_rows")
    right = offsets.alias("_offsets")
    join_cond = [F.col(f"_rows.{_PID}") == F.col(f"_offsets.{_PID}")] + [
        F.col(f"_rows.{c}").eqNullSafe(F.col(f"_offsets.{c}")) for c in group_cols
    ]
    joined = left.join(right, join_cond, "inner")
    number = (
        F.col(f"_rows.{_LOC}") - F.col(f"_offsets.{_FIRST}") + F.col(f"_offsets.{_BEFORE}") + 1
    ).cast("int")
    return joined.select(*[F.col(f"_rows.{c}") for c in df.columns], number.alias(name))
