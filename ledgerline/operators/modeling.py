"""Table operators of the warehouse model: deduplication, versioning, keys and lookups.

All operators are DataFrame -> DataFrame and are written to hold when one key
carries a large share of the rows: per-key reductions aggregate map-side
before the shuffle, lookups are plain joins that Spark sizes and splits at
run time, and gap-free numbering never gathers the table into one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose business key is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions only."""
    return df.where(F.col(end_col).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str,
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the latest ``order_by`` value, NULLs ranking last.

    Rows tied on the latest value are decided by ``tie_break`` columns
    (default: all remaining columns), so the result is repeatable.  Written as
    a ``max`` over a struct, the reduction runs partially on the map side, so a
    key holding a large share of the rows reaches the shuffle as one row per
    input partition.
    """
    others = [c for c in df.columns if c not in keys and c != order_by]
    tie = list(tie_break) if tie_break is not None else others
    rest = [c for c in others if c not in tie]
    best = F.max(F.struct(F.col(order_by).isNotNull().alias("__dated"), F.col(order_by),
                          *[F.col(c) for c in tie], *[F.col(c) for c in rest])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in [order_by, *tie, *rest]]) \
              .select(*df.columns)


def _positioned(df: DataFrame, sort: Sequence[Column], ties: Sequence[Column], num_partitions: int | None,
                materialize: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """Rows in sorted ranges, with ``__part`` and ``__pos``: the range of each and its place in all of them.

    The rows are stored, so that the sampled bounds of the ranges are the same
    for all that follows.
    """
    # Without a fixed count, adaptive execution may merge small range partitions; positions are
    # taken after that, so the numbering follows the partitions actually produced.
    ranged = df.repartitionByRange(num_partitions, *sort) if num_partitions else df.repartitionByRange(*sort)
    placed = ranged.sortWithinPartitions(*sort, *ties).withColumn("__pos", F.monotonically_increasing_id())
    if materialize is None:
        checkpoint_dir(df.sparkSession)
        return placed.checkpoint().withColumn("__part", F.shiftright("__pos", 33))
    return materialize(placed).withColumn("__part", F.shiftright("__pos", 33))


def close_validity(df: DataFrame, keys: Sequence[str], start: str, end: str,
                   order_by: Sequence[Column] | None = None, num_partitions: int | None = None,
                   materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Set each version's end to the day before the next version's start; the last gets NULL.

    Versions of a key (NULL equal to NULL) are ordered by ``order_by`` (default:
    start ascending).  All rows are sorted into ranges of key and order, so the
    versions of a frequent key are spread over several tasks.  Each range then
    looks up its last row's successor among the first rows of the ranges, one
    for each.
    """
    order = list(order_by) if order_by is not None else [F.col(start).asc_nulls_first()]
    placed = _positioned(df, [*[F.col(k).asc_nulls_first() for k in keys], *order],
                         [F.col(c).asc_nulls_first() for c in df.columns], num_partitions, materialize)
    row = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(start).alias("start"))
    firsts = placed.groupBy("__part").agg(F.min_by(row, "__pos").alias("__first"))
    after = firsts.select("__part", F.lead("__first").over(Window.orderBy("__part")).alias("__after"))
    following = F.coalesce(F.lead(row).over(Window.partitionBy("__part").orderBy("__pos")), F.col("__after"))
    linked = placed.join(F.broadcast(after), "__part").withColumn("__next", following)
    same = F.col("__next").isNotNull()
    for i, k in enumerate(keys):
        same &= F.col(f"__next.k{i}").eqNullSafe(F.col(k))
    return linked.withColumn(end, F.when(same, F.date_sub("__next.start", 1))).select(*df.columns)


def assign_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str,
                         tie_break: Sequence[str] = (), fallback_checkpoint: str | None = None,
                         num_partitions: int | None = None,
                         materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number rows 1..N in ``order_by`` order without moving them into one partition.

    Rows are range-partitioned on the sort key and sorted within partitions,
    each row records its partition and position, and the result is
    materialised (a reliable checkpoint, or ``materialize``, e.g. a write to a
    staging table that is replaced on every run) so the sampled range
    boundaries cannot change between the counting pass and the numbering
    pass.  Per-partition counts (one row per partition) give each partition's
    offset; that small table is broadcast.
    """
    if materialize is None:
        checkpoint_dir(df.sparkSession, fallback_checkpoint)
    sort = [F.col(c).asc_nulls_first() for c in order_by]
    ties = [F.col(c).asc_nulls_first() for c in tie_break]
    staged = _positioned(df, sort, ties, num_partitions, materialize)
    local = F.col("__pos").bitwiseAND(F.lit((1 << 33) - 1))
    counts = staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    keyed = staged.join(F.broadcast(offsets), "__part")
    return keyed.select((F.col("__offset") + local + 1).alias(name), *df.columns)


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                condition: Column | None = None) -> DataFrame:
    """Left outer equi-join of a large table to a lookup; every matching lookup row gives a row.

    Spark broadcasts the lookup if its measured size allows, and otherwise
    splits the partitions of frequent keys at run time.  ``condition`` adds a
    further join predicate (for range lookups) to the key equality.
    """
    rk = f"__rk_{right_key}"
    on = F.col(left_key) == F.col(rk)
    return left.join(right.withColumnRenamed(right_key, rk), on if condition is None else on & condition, "left").drop(rk)


def validity_timeline(versions: DataFrame, key: str, start: str, end: str, rank: Sequence[str],
                      payload: Sequence[str]) -> DataFrame:
    """Non-overlapping segments per key naming the version that wins on each day.

    A version is valid from ``start`` to ``end`` (inclusive; NULL end means
    open).  Where versions overlap, the one with the greatest ``rank`` columns
    wins.  Segment bounds are the starts and the day after each end; each
    segment ``[__from, __to)`` (``__to`` NULL: open) carries the winner's
    ``payload``.  Built from the versions alone, so an as-of lookup needs one
    range join and at most one segment matches a day.  Of versions with the same
    key and range only the winner is compared further, so the work for a key
    that holds many versions is bounded by the days they span.
    """
    v = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull() &
                       (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    ranked = F.struct(*[F.col(c).alias(f"__r{i}") for i, c in enumerate(rank)],
                      *[F.col(c).alias(f"__p{i}") for i, c in enumerate(payload)])
    v = v.groupBy(key, start, end).agg(F.max(ranked).alias("__version"))
    bounds = (v.select(key, F.col(start).alias("__b"))
               .unionByName(v.where(F.col(end).isNotNull()).select(key, F.date_add(F.col(end), 1).alias("__b")))
               .distinct())
    w = Window.partitionBy(key).orderBy("__b")
    segments = bounds.select(key, F.col("__b").alias("__from"), F.lead("__b").over(w).alias("__to"))
    cover = (segments.join(v.withColumnRenamed(key, "__vk"), F.col(key) == F.col("__vk"))
                     .where((F.col(start) <= F.col("__from")) &
                            (F.col(end).isNull() | (F.col(end) >= F.col("__from")))))
    best = cover.groupBy(key, "__from", "__to").agg(F.max("__version").alias("__w"))
    return best.select(key, "__from", "__to", *[F.col(f"__w.__p{i}").alias(c) for i, c in enumerate(payload)])


def as_of_join(left: DataFrame, timeline: DataFrame, left_key: str, left_date: str, key: str,
               payload: Sequence[str]) -> DataFrame:
    """Left join each row to the timeline segment of its key that contains its date."""
    right = timeline.withColumnRenamed(key, "__tk")
    cond = (F.col(left_date) >= F.col("__from")) & (F.col("__to").isNull() | (F.col(left_date) < F.col("__to")))
    out = lookup_join(left, right, left_key, "__tk", condition=cond)
    return out.drop("__from", "__to")
