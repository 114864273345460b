"""Ranks, row numbers and tiles that stay distributed when a group is huge.

A window partitioned by a hot key (one province may hold a third of all hospitals), or a national rank,
would sort everything in a single task. Here a value's magnitude puts it in one of a few thousand bins.
Ranks are computed within each bin, and a small table of the bins' row counts tells how many rows come
before it. Equal values share a bin, so ties are ranked as in a plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 64


def order_by(column: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(column)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def ranked(
    df: DataFrame,
    value: str,
    *,
    partition: list[str] = (),
    descending: bool = True,
    nulls_first: bool = True,
    tiebreak: list[str] = (),
) -> DataFrame:
    """Adds ``_rank``, ``_dense_rank``, ``_row_number`` and ``_count`` of the numeric ``value`` within ``partition``.

    ``_rank`` leaves gaps after ties, ``_dense_rank`` does not, ``_row_number`` orders ties by ``tiebreak``
    (any order when empty), and ``_count`` is the group's number of rows.
    """
    parts = list(partition)
    size = F.floor(F.log2(F.abs(F.col(value)) + 1) * BINS_PER_DOUBLING)
    binned = df.withColumn("_bin", (F.signum(value) * size).cast("int"))
    along = order_by("_bin", descending, nulls_first)
    before = Window.partitionBy(*parts).orderBy(along).rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy(*parts, "_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.greatest(F.count_distinct(value), F.lit(1)).alias("_values")
    )
    bins = bins.select(
        *parts, "_bin",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_values").over(before), F.lit(0)).alias("_values_before"),
        F.sum("_n").over(Window.partitionBy(*parts)).alias("_count"),
    )
    within = Window.partitionBy(*parts, "_bin").orderBy(order_by(value, descending, nulls_first))
    rows = Window.partitionBy(*parts, "_bin").orderBy(
        order_by(value, descending, nulls_first), *[F.col(c).asc_nulls_last() for c in tiebreak]
    )
    placed = binned.withColumns({
        "_in_rank": F.rank().over(within), "_in_dense": F.dense_rank().over(within), "_in_row": F.row_number().over(rows)
    })
    return join_null_safe(placed, bins, [*parts, "_bin"]).select(
        *df.columns,
        (F.col("_rows_before") + F.col("_in_rank")).cast("int").alias("_rank"),
        (F.col("_values_before") + F.col("_in_dense")).cast("int").alias("_dense_rank"),
        (F.col("_rows_before") + F.col("_in_row")).cast("int").alias("_row_number"),
        "_count",
    )


def tile_of(position: Column, count: Column, tiles: int) -> Column:
    """NTILE for a 1-based position among ``count`` rows: sizes differ by at most one, earlier tiles larger."""
    base = F.call_function("div", count, F.lit(tiles))
    rem = count % tiles
    big = rem * (base + 1)
    return F.when(
        position <= big, F.call_function("div", position - 1, base + 1) + 1
    ).otherwise(rem + F.call_function("div", position - big - 1, F.greatest(base, F.lit(1))) + 1).cast("int")


def _plain_ranks(key: str, value: str, descending: bool, group: str | None) -> Column:
    groups = Window.partitionBy(*([group] if group else []))
    along = groups.orderBy(order_by(value, descending, nulls_first=descending))
    each = groups.orderBy(order_by(value, descending, nulls_first=descending), key)
    return F.struct(
        F.rank().over(along).alias("rank"), F.dense_rank().over(along).alias("dense_rank"),
        F.row_number().over(each).alias("row_number"), F.count(F.lit(1)).over(groups).alias("count"),
    )


def ranked_orders(df: DataFrame, key: str, orders: dict[str, tuple[str, bool, str | None]], few: bool = False) -> DataFrame:
    """Ranks the rows of ``df`` along several orders at once.

    ``orders`` maps a new column to (whole-number column, descending, text column whose groups are ranked apart or
    None for one ranking of all rows). Each new column is a struct of ``rank``, ``dense_rank``, ``row_number`` and
    ``count``. NULL ranks as the largest value; row numbers of ties follow ``key``, which must be unique.

    ``few`` promises rows few enough to broadcast: one task then sorts them all, which gives the same ranks sooner.
    """
    if few:
        return df.select("*", *[_plain_ranks(key, *order).alias(name) for name, order in orders.items()])
    entries = []
    for i, (value, descending, group) in enumerate(orders.values()):
        size = F.coalesce(F.col(value).cast("long"), F.lit(2**62))
        entries.append(F.struct(
            F.lit(i).alias("_order"),
            (F.col(group) if group else F.lit(None)).cast("string").alias("_group"),
            (-size if descending else size).alias("_value"),
            # One entry carries the row itself through the ranking.
            F.when(F.lit(i == 0), F.struct(*df.columns)).alias("_row"),
        ))
    melted = df.select(F.col(key).alias("_key"), F.inline(F.array(*entries)))
    placed = ranked(melted, "_value", partition=["_order", "_group"], descending=False, tiebreak=["_key"])
    place = F.struct(*[F.col(f"_{c}").alias(c) for c in ("rank", "dense_rank", "row_number", "count")])
    back = placed.groupBy("_key").agg(
        F.first("_row", ignorenulls=True).alias("_row"),
        *[F.max(F.when(F.col("_order") == i, place)).alias(name) for i, name in enumerate(orders)],
    )
    return back.select("_row.*", *orders)
