"""The running maximum over strictly earlier rows, without one task per group.

A prefix maximum is a scan in order, which a plain window runs as one task
per group. Here the rows are range-partitioned on ``(group, order)`` into
contiguous blocks; a small table of per-block maxima gives every block the
maximum of all blocks before it, and a window inside each block finishes the
scan. No task holds more than one block, however large a group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def max_before(df: DataFrame, group_cols, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same group with a smaller ``order_col``.

    ``order_col`` must be integral (a range frame of one unit below the row
    makes "strictly smaller" exact, so ties never see each other). Rows with
    no earlier row get NULL.

    The blocks come from ``repartitionByRange``, whose bounds are sampled
    at run time. The numbered rows are written once under the checkpoint
    folder, so the block maxima and the rows they are joined back to see the
    same blocks even if a stage is recomputed. The block table has at most
    one row per partition and group boundary, so adaptive execution
    broadcasts it.
    """
    group_cols = list(group_cols)
    blk = "_blk"
    ranged = df.repartitionByRange(*group_cols, order_col).withColumn(blk, F.spark_partition_id())
    rows = materialize(ranged, "frontier-blocks")
    keys = group_cols + [blk]
    earlier_blocks = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy(*keys)
        .agg(F.max(value_col).alias("_bmax"))
        .select(*keys, F.max("_bmax").over(earlier_blocks).alias("_base"))
    )
    on = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(bases[c]) for c in keys])
    joined = rows.join(bases, on, "inner").select(rows["*"], bases["_base"])
    earlier_rows = Window.partitionBy(*keys).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    out = joined.withColumn(out_col, F.greatest(F.col("_base"), F.max(value_col).over(earlier_rows)))
    return out.drop(blk, "_base")
