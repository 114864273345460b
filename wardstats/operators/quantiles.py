"""Exact percentiles, box-plot statistics and approximate quantiles of wait measures.

Exact continuous percentiles use a frequency table: rows are first reduced to
one row per group and distinct value with its count (a partial aggregation,
so a hot group such as the MRI procedure is combined map-side), and a
cumulative count over each group's distinct values locates the two values
around position ``1 + q (n - 1)``. A one-decimal measure has a bounded number
of distinct values, so each group's table stays small however many rows the
group holds. Interpolation is done exactly, as a fraction of integers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.exact import idiv, round_ratio, tenths
from wardstats.operators import rollup as R
from wardstats.plans.load import Warehouse

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def frequencies(df: DataFrame, value: Column, groups: list[str]) -> DataFrame:
    """One row per group and non-NULL integer ``value`` (``_v``) with its row count (``_c``)."""
    return (
        df.select(*groups, value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*groups, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def _fraction(q: float) -> tuple[int, int]:
    f = Fraction(q).limit_denominator(10_000)
    return f.numerator, f.denominator


def percentile_parts(freq: DataFrame, groups: list[str], fractions: dict[str, float]) -> DataFrame:
    """Per group: ``n``, ``min_v``, ``max_v`` and each named percentile as ``<name>_num / <name>_den``.

    The percentile of fraction q is ``v_lo + (h - lo) (v_hi - v_lo)`` at
    ``h = 1 + q (n - 1)``, where ``v_lo`` and ``v_hi`` are the values at ranks
    ``floor(h)`` and ``ceil(h)``; it is kept as an exact fraction of integers.
    """
    by_group = Window.partitionBy(*groups)
    upto = by_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = freq.select(*groups, "_v", F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(by_group).alias("n"))
    n = F.col("n")
    aggs = [F.min("_v").alias("min_v"), F.max("_v").alias("max_v")]
    for name, q in fractions.items():
        num, den = _fraction(q)
        pos = (n - 1) * num
        lo = idiv(pos, F.lit(den)) + 1
        hi = F.when(pos % den > 0, lo + 1).otherwise(lo)
        aggs += [
            F.min(F.when(F.col("_cum") >= lo, F.col("_v"))).alias(f"{name}_lo"),
            F.min(F.when(F.col("_cum") >= hi, F.col("_v"))).alias(f"{name}_hi"),
        ]
    parts = cum.groupBy(*groups, "n").agg(*aggs)
    cols = [*groups, "n", "min_v", "max_v"]
    for name, q in fractions.items():
        num, den = _fraction(q)
        rem = ((n - 1) * num) % den
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        cols += [(lo * den + rem * (hi - lo)).alias(f"{name}_num"), F.lit(den).cast("long").alias(f"{name}_den")]
    return parts.select(*cols)


def _p90_frequencies(wh: Warehouse, *dim_columns: str | Column) -> DataFrame:
    """p90 frequencies per procedure id, then keyed by procedure attributes."""
    by_id = frequencies(wh.wait_times, tenths("p90_wait_days"), ["procedure_id"])
    return R.with_procedures(by_id, wh, *dim_columns)


def wait_distribution(wh: Warehouse) -> DataFrame:
    """Extremes, quartiles, mean, 90th percentile and spread of p90 waits per procedure (one decimal)."""
    keys = ["procedure_name", "category", "benchmark_90_days"]
    freq = _p90_frequencies(wh, F.col("name").alias("procedure_name"), "category", "benchmark_90_days")
    freq = freq.groupBy(*keys, "_v").agg(F.sum("_c").alias("_c"))
    parts = percentile_parts(freq, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9})
    sums = R.with_procedures(R.partial(wh, "procedure_id"), wh, F.col("name").alias("procedure_name"),
                             "category", "benchmark_90_days")
    sums = sums.groupBy(*keys).agg(*R.merged_sums())
    j = sums.join(parts, keys, "left")

    def r1(name: str) -> Column:
        return round_ratio(F.col(f"{name}_num"), F.col(f"{name}_den") * 10, 1)

    # IQR from unrounded quartiles: q3 - q1 = (q3_num - q1_num) / den (both quartiles share den 4).
    iqr = round_ratio(
        F.col("q3_num") * F.col("q1_den") - F.col("q1_num") * F.col("q3_den"),
        F.col("q1_den") * F.col("q3_den") * 10, 1,
    )
    return j.select(
        "procedure_name", "category", F.col("benchmark_90_days").cast("int").alias("benchmark_90_days"),
        (F.col("min_v") / 10).alias("min_p90"),
        r1("q1").alias("q1_p90"),
        r1("median").alias("median_p90"),
        round_ratio("p90_s", F.col("p90_n") * 10, 1).alias("mean_p90"),
        r1("q3").alias("q3_p90"),
        r1("p90").alias("p90_of_p90"),
        (F.col("max_v") / 10).alias("max_p90"),
        iqr.alias("iqr_days"),
        F.col("rows").alias("observations"),
    ).orderBy(F.col("mean_p90").desc_nulls_last(), "procedure_name")


def _box_parts(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(frequencies by procedure name, quartiles and whisker fences per procedure name)."""
    freq = _p90_frequencies(wh, F.col("name").alias("procedure_name"))
    freq = freq.groupBy("procedure_name", "_v").agg(F.sum("_c").alias("_c"))
    parts = percentile_parts(freq, ["procedure_name"], QUARTILES)
    # Quartiles share the denominator 4, so the fences 2.5 q1 - 1.5 q3 and
    # 2.5 q3 - 1.5 q1 are (5 q1_num - 3 q3_num) / 8 and (5 q3_num - 3 q1_num) / 8.
    parts = parts.withColumn("_low8", F.col("q1_num") * 5 - F.col("q3_num") * 3).withColumn(
        "_high8", F.col("q3_num") * 5 - F.col("q1_num") * 3
    )
    return freq, parts


def procedure_box_stats(wh: Warehouse) -> DataFrame:
    """Box-plot statistics of p90 waits per procedure: quartiles, whiskers and outlier count."""
    freq, parts = _box_parts(wh)
    inside = (F.col("_v") * 8 >= F.col("_low8")) & (F.col("_v") * 8 <= F.col("_high8"))
    whiskers = freq.join(parts.select("procedure_name", "_low8", "_high8"), "procedure_name").groupBy(
        "procedure_name"
    ).agg(
        F.min(F.when(inside, F.col("_v"))).alias("wl"),
        F.max(F.when(inside, F.col("_v"))).alias("wh"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).alias("outlier_count"),
    )
    targets = wh.procedures.groupBy(F.col("name").alias("procedure_name")).agg(
        F.max("benchmark_90_days").cast("int").alias("target_days")
    )
    out = parts.join(whiskers, "procedure_name").join(targets, "procedure_name", "left")

    def unrounded(name: str) -> Column:
        return F.col(f"{name}_num").cast("double") / (F.col(f"{name}_den") * 10).cast("double")

    return out.select(
        "procedure_name", "target_days",
        unrounded("q1").alias("q1"), unrounded("median").alias("median"), unrounded("q3").alias("q3"),
        (F.col("wl") / 10).alias("whisker_low"), (F.col("wh") / 10).alias("whisker_high"),
        F.col("outlier_count").cast("long").alias("outlier_count"),
    ).orderBy(F.col("median").desc(), "procedure_name")


def wait_outlier_rows(wh: Warehouse) -> DataFrame:
    """Wait rows whose p90 lies outside their procedure's box-plot whiskers."""
    freq, parts = _box_parts(wh)
    inside = (F.col("_v") * 8 >= F.col("_low8")) & (F.col("_v") * 8 <= F.col("_high8"))
    whiskers = freq.join(parts.select("procedure_name", "_low8", "_high8"), "procedure_name").groupBy(
        "procedure_name"
    ).agg(F.min(F.when(inside, F.col("_v"))).alias("wl"), F.max(F.when(inside, F.col("_v"))).alias("wh"))
    # One row per procedure name: broadcast back to the procedure ids, then to the wait rows.
    by_id = wh.side("dim_procedures", "procedure_id", F.col("name").alias("procedure_name")).join(
        F.broadcast(whiskers), "procedure_name"
    )
    rows = wh.wait_times.select("record_id", "procedure_id", "p90_wait_days").where(
        F.col("p90_wait_days").isNotNull()
    ).join(F.broadcast(by_id), "procedure_id")
    v = tenths("p90_wait_days")
    side = F.when(v < F.col("wl"), "low").when(v > F.col("wh"), "high")
    return rows.select(
        "record_id", "procedure_name", "p90_wait_days",
        (F.col("wl") / 10).alias("whisker_low"), (F.col("wh") / 10).alias("whisker_high"),
        side.alias("side"),
    ).where(F.col("side").isNotNull())


def approx_wait_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of p90 waits per procedure name.

    Spark's sketch returns values of the group whose rank is within
    ``n / accuracy`` of the exact rank, in one pass with bounded memory.
    """
    rows = R.with_procedures(
        wh.wait_times.select("procedure_id", "p90_wait_days").where(F.col("p90_wait_days").isNotNull()),
        wh, F.col("name").alias("procedure_name"),
    )
    qs = F.percentile_approx("p90_wait_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = rows.groupBy("procedure_name").agg(F.count(F.lit(1)).alias("observations"), qs.alias("_q"))
    return g.select(
        "procedure_name", "observations",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75", "q90"))],
    ).orderBy("procedure_name")


# ---------------------------------------------------------------------------
# Exact quantiles of whole columns by histogram refinement
# ---------------------------------------------------------------------------

REFINE_BUCKETS = 4096


def _rank_values(df: DataFrame, columns: dict[str, Column], targets: dict[str, list[int]],
                 bounds: dict[str, tuple[int, int]]) -> dict[tuple[str, int], int]:
    """The integer value at each 1-based ascending rank of each column.

    Each round counts, in one distributed job, how many rows fall into each of
    ``REFINE_BUCKETS`` equal slices of every value range still being searched
    (ranks of one column searching the same range share one histogram), then
    narrows each rank's range to the slice holding it. Only the small
    histograms reach the driver; no column is sorted or gathered, so the cost
    is a few scans whatever the number of distinct values.
    """
    state = {}
    for name, ranks in targets.items():
        lo, hi = bounds[name]
        for r in ranks:
            state[(name, r)] = (lo, hi, r)
    resolved: dict[tuple[str, int], int] = {}
    while True:
        for key, (lo, hi, _) in state.items():
            if lo == hi:
                resolved[key] = lo
        active = {k: v for k, v in state.items() if k not in resolved}
        if not active:
            return resolved
        ranges = sorted({(name, lo, hi) for (name, _), (lo, hi, _) in active.items()})
        entries = []
        for i, (name, lo, hi) in enumerate(ranges):
            width = -(-(hi - lo + 1) // REFINE_BUCKETS)
            x = columns[name]
            entries.append(F.when(
                x.between(lo, hi), F.struct(F.lit(i).alias("t"), idiv(x - F.lit(lo), F.lit(width)).alias("b"))
            ))
        hist = (
            df.select(F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy(F.col("e.t").alias("t"), F.col("e.b").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        counts: dict[int, dict[int, int]] = {}
        for row in hist:
            counts.setdefault(row["t"], {})[row["b"]] = row["c"]
        for key, (lo, hi, r) in active.items():
            i = ranges.index((key[0], lo, hi))
            width = -(-(hi - lo + 1) // REFINE_BUCKETS)
            seen = 0
            for b in sorted(counts.get(i, {})):
                c = counts[i][b]
                if seen + c >= r:
                    new_lo = lo + b * width
                    state[key] = (new_lo, min(hi, new_lo + width - 1), r - seen)
                    break
                seen += c


def column_quantiles(df: DataFrame, columns: dict[str, Column], fractions: dict[str, float]) -> dict[str, dict]:
    """Exact count, mean, sample deviation, extremes and continuous quantiles of integer-valued columns.

    ``columns`` maps a name to an integer expression (for example tenths of a
    one-decimal measure). Returns, per name, plain numbers in those integer
    units: n, sum, sum of squares, min, max and each named quantile as a float.
    """
    aggs = []
    for name, x in columns.items():
        xd = x.cast("decimal(38,0)")
        aggs += [
            F.count(x).alias(f"{name}__n"), F.sum(xd).alias(f"{name}__s"), F.sum(xd * xd).alias(f"{name}__ss"),
            F.min(x).alias(f"{name}__min"), F.max(x).alias(f"{name}__max"),
        ]
    row = df.agg(*aggs).first()
    stats: dict[str, dict] = {}
    targets: dict[str, list[int]] = {}
    bounds: dict[str, tuple[int, int]] = {}
    for name in columns:
        n = row[f"{name}__n"]
        stats[name] = {"n": n, "sum": row[f"{name}__s"], "sumsq": row[f"{name}__ss"],
                       "min": row[f"{name}__min"], "max": row[f"{name}__max"]}
        if n:
            ranks = set()
            for q in fractions.values():
                num, den = _fraction(q)
                pos = (n - 1) * num
                ranks.add(pos // den + 1)
                ranks.add(pos // den + 1 + (1 if pos % den else 0))
            targets[name] = sorted(ranks)
            bounds[name] = (int(row[f"{name}__min"]), int(row[f"{name}__max"]))
    values = _rank_values(df, columns, targets, bounds) if targets else {}
    for name in columns:
        n = stats[name]["n"]
        for qname, q in fractions.items():
            if not n:
                stats[name][qname] = None
                continue
            num, den = _fraction(q)
            pos = (n - 1) * num
            lo_rank, rem = pos // den + 1, pos % den
            v_lo = values[(name, lo_rank)]
            v_hi = values[(name, lo_rank + (1 if rem else 0))]
            stats[name][qname] = float(Fraction(v_lo) + Fraction(rem, den) * (v_hi - v_lo))
    return stats
