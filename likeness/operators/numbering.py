"""Dense row numbers in a stated order, without a single-task window.

``row_number()`` over an unpartitioned window (or over a window partitioned
by a hot key) sends every row of the group through one task.  Here rows
are first collapsed into (distinct row, copies) so that a row copied very
many times costs one row, then split into buckets by quantiles of the
leading order column (sampled), numbered inside each (group, bucket) with a running
sum of copies, and shifted by the sizes of the earlier buckets of the same
group.  A group that holds a third of all rows is therefore spread over
many buckets and tasks; only one small row per (group, bucket) is needed
to compute the shifts.  The bucket bounds are computed once and become
literals of the plan, so a recomputed task numbers exactly as before.

Rows tied on every group and order column must be interchangeable (copies):
they receive consecutive numbers in no particular order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

MIN_BUCKETS = 64
MAX_BUCKETS = 64 * 64
ROWS_PER_BUCKET = 1_000_000
SAMPLE_PER_BUCKET = 32
_CHUNK = 64


def _literal(bound) -> Column:
    """A bound as a literal; a row stands for a struct, whose fields are compared in turn."""
    if isinstance(bound, Row):
        # Whole numbers in it must be bigint, as structs compare only fields of one type.
        fields = {n: F.lit(x).cast("long") if isinstance(x, int) else F.lit(x) for n, x in bound.asDict().items()}
        return F.struct(*[x.alias(n) for n, x in fields.items()])
    return F.lit(bound)


def _count_at_or_below(col: Column, bounds: list) -> Column:
    return sum((F.when(col >= _literal(b), 1).otherwise(0) for b in bounds), F.lit(0))


def _bucket(col: Column, bounds: list) -> Column:
    """Index of the bucket of ``col``: the number of bounds at or below it.

    Up to 64 bounds are compared directly; more are split into chunks of 64,
    so a row is compared with the first bound of each chunk and then with
    the bounds of its own chunk only.
    """
    if not bounds:
        return F.lit(0)
    if len(bounds) <= _CHUNK:
        return _count_at_or_below(col, bounds)
    chunks = [bounds[i : i + _CHUNK] for i in range(0, len(bounds), _CHUNK)]
    coarse = _count_at_or_below(col, [c[0] for c in chunks[1:]])
    table = F.array(*[F.array(*[_literal(b) for b in c]) for c in chunks])
    fine = F.aggregate(
        F.element_at(table, coarse + 1), F.lit(0), lambda acc, b: acc + F.when(col >= b, 1).otherwise(0)
    )
    return coarse * _CHUNK + fine


def bucket_bounds(df: DataFrame, column: str, buckets: int | None = None) -> list:
    """Bounds of about equal buckets of ``column``, from a sample.

    The number of buckets grows with the rows (about a million per bucket,
    at least 64, at most 4096).  The sample holds about 32 values per
    bucket whatever the size of ``df``, so collecting it is cheap; any
    orderable type works.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    n = values.count()
    if n == 0:
        return []
    if buckets is None:
        buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, -(-n // ROWS_PER_BUCKET)))
    fraction = min(1.0, buckets * SAMPLE_PER_BUCKET / n)
    sample = sorted(r[0] for r in values.sample(False, fraction, seed=7).collect())
    if not sample:
        return []
    picks = [sample[(i * len(sample)) // buckets] for i in range(1, buckets)]
    return sorted(set(picks))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    *,
    name: str = "row_number",
    start: int = 1,
    bounds: list | None = None,
) -> DataFrame:
    """Add column ``name``: the position of each row in ``order_by`` order
    (ascending, nulls first), from ``start`` without gaps, per
    ``partition_by`` group or over the whole frame.

    ``bounds`` split the leading order column into buckets; by default they
    are approximate quantiles of that column (numeric or timestamp).
    """
    groups = list(partition_by)
    keys = [*groups, *order_by]
    lead = order_by[0]
    if bounds is None:
        bounds = bucket_bounds(df, lead)
    others = [c for c in df.columns if c not in keys]
    # Copies collapse into one row and a count, combined before the shuffle.
    distinct = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.any_value(c).alias(c) for c in others]
    )
    distinct = distinct.withColumn("_bucket", _bucket(F.col(lead), bounds))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    distinct = distinct.withColumn("_local", F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
    sizes = distinct.groupBy(*groups, "_bucket").agg(F.sum("_copies").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
    )
    if not groups:
        # One row per bucket: bounded by the bucket count, safe to broadcast.
        sizes = F.broadcast(sizes)
    cond = [F.col("_bucket") == F.col("_b")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    first = F.lit(start) + F.col("_off") + F.col("_local")
    numbered = distinct.join(sizes, cond, "inner").select(*df.columns, first.alias("_first"), "_copies")
    out = numbered.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    return out.select(*df.columns, (F.col("_first") + F.col("_i")).alias(name))


def previous_row(df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str], columns: Sequence[str],
                 *, name: str = "previous") -> DataFrame:
    """Add ``name``: a struct of the ``columns`` of the row before, null for a group's first.

    Rows are ordered by ``order_by`` within ``partition_by``; no two rows of a group may
    tie.  As in ``number_rows``, a group is split into buckets by its leading order
    column.  The last row of each bucket is carried to the next one that has rows.
    """
    groups = list(partition_by)
    rows = df.withColumn("_bucket", _bucket(F.col(order_by[0]), bucket_bounds(df, order_by[0])))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order_by)
    rows = rows.withColumn("_before", F.lag(F.struct(*columns)).over(inside))
    ends = rows.groupBy(*groups, "_bucket").agg(F.max(F.struct(*order_by, F.struct(*columns).alias("_row"))).alias("_end"))
    earlier = F.lag("_end._row").over(Window.partitionBy(*groups).orderBy("_bucket"))
    ends = ends.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_bucket").alias("_b"), earlier.alias("_carried"))
    same = [F.col("_bucket") == F.col("_b")] + [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    return rows.join(ends, same).select(*df.columns, F.coalesce("_before", "_carried").alias(name))
