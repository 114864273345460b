"""Exact rounding agrees with decimal arithmetic on random integers, signs and scales."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from wardstats.functions.exact import rounded_tenths, round_ratio

PAIRS = st.lists(
    st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9).filter(lambda d: d != 0)),
    min_size=1, max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(PAIRS, st.sampled_from([0, 1, 2]))
def test_round_ratio_matches_decimal(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r["r"] for r in df.select(round_ratio("num", "den", digits).alias("r")).collect()]
    quantum = Decimal(1).scaleb(-digits)
    expected = [float((Decimal(n) / Decimal(d)).quantize(quantum, rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_rounded_tenths_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r["t"] for r in df.select(rounded_tenths("s", "n").alias("t")).collect()]
    expected = [int((Decimal(s) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for s, n in pairs]
    assert got == expected
