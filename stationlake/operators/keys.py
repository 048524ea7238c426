"""Surrogate keys in arrival order, days and time-of-day slots.

Ids are part of the answer: "latest" means highest day id, then highest
slot id, so ids must follow arrival order exactly and must not depend on
how the data is split. Hash ids or ``monotonically_increasing_id`` would
not do; :func:`sequence` numbers rows densely without moving them all to
one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import day_start, utc_date
from ..session import materialize

# Rows per block in :func:`sequence`; bounds the rows any one window task sorts.
BLOCK_ROWS = 1 << 16


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def sequence(
    df: DataFrame,
    order_cols,
    pos_col: str,
    out_col: str = "seq",
    start: int = 0,
    partition_cols=(),
    block_rows: int = BLOCK_ROWS,
    coarse: F.Column | None = None,
    rank_col: str | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3, ... (plus ``start``) in order of ``order_cols`` then ``pos_col``.

    ``pos_col`` is an integer that is unique within each group of
    ``order_cols``. Numbering restarts in each group of ``partition_cols``.

    The rows are cut into blocks of at most ``block_rows`` consecutive
    positions. Block sizes come from a partial aggregate, a running sum over
    the small block table gives each block its offset, and a window over
    each block numbers its rows. No task ever holds more than one block of
    rows, however hot a group is, and the result is the same for any
    partitioning of the input.

    ``coarse`` is an optional key that never decreases along the order (for
    example the day of a timestamp that leads the order). With it the block
    offsets are summed in two levels: totals per coarse key in one small
    window, then blocks within each coarse key in windows partitioned by it,
    so no single task sees the whole block table.

    ``rank_col`` names a column that already numbers each block's rows, see
    :func:`first_copies`; it is replaced by the result, and no row is moved.
    """
    order_cols = list(order_cols)
    partition_cols = list(partition_cols)
    blk = "_blk"
    b = df.withColumn(blk, F.floor(F.col(pos_col) / F.lit(block_rows)))
    lead = []
    if coarse is not None:
        b = b.withColumn("_coarse", coarse)
        lead = ["_coarse"]
    keys = partition_cols + lead + order_cols + [blk]
    counts = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.unboundedPreceding, -1)
    within = Window.orderBy(*[F.asc_nulls_first(c) for c in order_cols + [blk]]).rowsBetween(*before)
    within = within.partitionBy(*(partition_cols + lead)) if partition_cols + lead else within
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    if coarse is not None:
        totals = counts.groupBy(*(partition_cols + lead)).agg(F.sum("_n").alias("_t"))
        across = Window.orderBy(F.asc_nulls_first("_coarse")).rowsBetween(*before)
        across = across.partitionBy(*partition_cols) if partition_cols else across
        bases = totals.withColumn("_base", F.coalesce(F.sum("_t").over(across), F.lit(0))).drop("_t")
        offsets = offsets.join(bases, _null_safe_on(offsets, bases, partition_cols + lead), "inner").select(
            *[offsets[c] for c in keys], (offsets["_off"] + bases["_base"]).alias("_off")
        )
    else:
        offsets = offsets.drop("_n")
    offsets = offsets.select(*keys, "_off")
    # As one value the keys are never NULL, so join and window can share one shuffle of the rows.
    joined = b.withColumn("_key", F.struct(*keys)).join(offsets.select(F.struct(*keys).alias("_key"), "_off"), "_key")
    rank = F.col(rank_col) if rank_col else F.row_number().over(Window.partitionBy("_key").orderBy(pos_col))
    out = joined.withColumn(out_col, (F.col("_off") + rank + F.lit(start)).cast("long"))
    return out.drop(blk, "_off", "_key", *lead, *([rank_col] if rank_col else []))


def first_copies(df: DataFrame, group_col: str, pos_col: str, counted: Column, rank_col: str) -> DataFrame:
    """One row for each ``pos_col`` of a group, those that are ``counted`` numbered 1, 2, 3, ... in each block.

    Rows with the same position are copies. Blocks are those of
    :func:`sequence`. Rows are moved once, and none are compared whole.
    """
    block = Window.partitionBy(group_col, "_blk").orderBy(pos_col)
    rows = df.withColumn("_blk", F.floor(F.col(pos_col) / F.lit(BLOCK_ROWS)))
    rows = rows.withColumn("_copy", F.coalesce(F.lag(pos_col).over(block) == F.col(pos_col), F.lit(False)))
    new = F.when(counted & ~F.col("_copy"), 1).otherwise(0)
    upto = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(rank_col, F.sum(new).over(upto)).where(~F.col("_copy")).drop("_blk", "_copy")


def places(df: DataFrame, order: list[Column], out_col: str = "pos") -> DataFrame:
    """Number rows 1, 2, 3, ... in the given order, which must be total.

    Rows are range-partitioned and sorted in their partitions; only the size
    of each partition is summed up in one place. The sorted rows are written
    once, so that sizes and rows come from one partitioning.
    """
    at = F.monotonically_increasing_id()
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_at", at), "sorted")
    # The id counts a partition's rows in its low 33 bits and the partitions above them.
    part = F.shiftright("_at", 33).alias("_part")
    sizes = ranged.groupBy(part).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return ranged.join(offsets, F.shiftright("_at", 33) == F.col("_part")).select(
        place.cast("long").alias(out_col), *df.columns
    )


def stored_days(fecha: DataFrame) -> DataFrame:
    """The id each stored date resolves to: the highest id on that date."""
    return (
        fecha.where(F.col("momento").isNotNull())
        .groupBy(F.to_date("momento").alias("day"))
        .agg(F.max("id_fecha").alias("stored_id"))
    )


def resolve_days(polls: DataFrame, fecha: DataFrame, max_fecha: int, order_col: str | None = None) -> DataFrame:
    """File every poll under a day id, creating one id per new UTC date.

    The day is the UTC date of ``fetched_at``. A stored date reuses its
    highest id. New dates get ids from ``max_fecha + 1``, in date order, or,
    with ``order_col``, in order of the first poll (by ``order_col`` then
    ``poll_name``) with that date. Returns ``poll_name, day, id_fecha,
    created``. Dates are few (one per calendar day), so numbering them
    needs no more than one small window.
    """
    p = polls.select("poll_name", utc_date(F.col("fetched_at")).alias("day"), *([order_col] if order_col else []))
    stored = stored_days(fecha)
    if order_col:
        firsts = p.groupBy("day").agg(F.min(F.struct(order_col, "poll_name")).alias("_first"))
        new = firsts.join(stored, "day", "left_anti")
        w = Window.orderBy(F.col("_first"))
    else:
        new = p.select("day").distinct().join(stored, "day", "left_anti")
        w = Window.orderBy("day")
    new = new.select("day", (F.row_number().over(w) + F.lit(max_fecha)).cast("long").alias("new_id"))
    return (
        p.join(stored, "day", "left")
        .join(new, "day", "left")
        .select(
            "poll_name",
            "day",
            F.coalesce("stored_id", "new_id").alias("id_fecha"),
            F.col("stored_id").isNull().alias("created"),
        )
    )


def new_day_rows(poll_days: DataFrame) -> DataFrame:
    """Day-table rows for the dates :func:`resolve_days` created."""
    return (
        poll_days.where("created")
        .select("id_fecha", "day")
        .distinct()
        .select("id_fecha", day_start(F.col("day")).alias("momento"))
    )


def stored_slots(momentos: DataFrame) -> DataFrame:
    """The id each stored (day, time) pair resolves to: the lowest id."""
    return momentos.groupBy("fk_fecha", "momento").agg(F.min("id_momento").alias("stored_id"))


def first_writers(accepted: DataFrame) -> DataFrame:
    """Per (fk_fecha, momento): the earliest accepted feature's arrival rank and station.

    ``accepted`` needs ``fk_fecha, momento, seq, fk_estacion``. Fixed-width
    ``min``/``min_by`` buffers keep this a hash aggregate with map-side
    combining, so a hot slot costs no more than a cold one.
    """
    return accepted.groupBy("fk_fecha", "momento").agg(
        F.min("seq").alias("first_seq"), F.min_by("fk_estacion", "seq").alias("fk_estacion")
    )


def resolve_slots(accepted: DataFrame, momentos: DataFrame, max_momento: int) -> tuple[DataFrame, DataFrame]:
    """Slot ids for accepted readings, creating the missing ones.

    Returns ``(slot_map, new_slots)``: ``slot_map`` has ``fk_fecha,
    momento, fk_momento`` for every pair the readings need; ``new_slots``
    holds store rows for the pairs the store lacked, numbered from
    ``max_momento + 1`` in order of each pair's first accepted feature and
    owned by that feature's station.
    """
    writers = first_writers(accepted)
    # Only slots of the readings' own days matter, not the whole slot history.
    stored = stored_slots(momentos.join(writers.select("fk_fecha").distinct(), "fk_fecha", "left_semi"))
    new = sequence(
        writers.join(stored, ["fk_fecha", "momento"], "left_anti"),
        order_cols=[],
        pos_col="first_seq",
        out_col="id_momento",
        start=max_momento,
    )
    new_slots = new.select("id_momento", "fk_estacion", "fk_fecha", "momento")
    slot_map = (
        writers.select("fk_fecha", "momento")
        .join(stored, ["fk_fecha", "momento"], "left")
        .join(new_slots.select("fk_fecha", "momento", F.col("id_momento").alias("new_id")), ["fk_fecha", "momento"], "left")
        .select("fk_fecha", "momento", F.coalesce("stored_id", "new_id").alias("fk_momento"))
    )
    return slot_map, new_slots


def slot_map_of(momentos: DataFrame, new_slots: DataFrame) -> DataFrame:
    """Every (fk_fecha, momento) pair with the slot id it resolves to: stored pairs, then new ones."""
    stored = stored_slots(momentos).select("fk_fecha", "momento", F.col("stored_id").alias("fk_momento"))
    return stored.unionByName(new_slots.select("fk_fecha", "momento", F.col("id_momento").alias("fk_momento")))
