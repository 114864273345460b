"""Hand-made inputs with hand-computed answers (all rows are made up for the tests)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

import pytest

from tests.builders import JOIN_MODE, extracts, financial, hospital, wait, warehouse
from wardstats.functions.exact import mean_1dp, round_ratio
from wardstats.operators import analyses as A
from wardstats.operators import dashboard as D
from wardstats.operators import quantiles as Q
from wardstats.operators import views as V
from wardstats.plans.load import clean


@pytest.fixture(autouse=True, params=["shuffle", "broadcast"])
def join_mode(request):
    JOIN_MODE["mode"] = request.param
    yield request.param
    JOIN_MODE["mode"] = "shuffle"


def test_rounded_mean_is_exact_at_halves(spark):
    # 5,000 rows of 1.1 and 5,001 of 1.0: the true mean 1.04999... rounds to 1.0.
    df = spark.range(10_001).select(F.when(F.col("id") < 5000, 11).otherwise(10).alias("t"))
    got = df.agg(mean_1dp(F.sum("t"), F.count("t")).alias("m")).first()["m"]
    assert got == 1.0
    pair = spark.createDataFrame([(10,), (11,)], "t long").agg(mean_1dp(F.sum("t"), F.count("t")).alias("m"))
    assert pair.first()["m"] == 1.1


def test_round_ratio_signs_and_zero(spark):
    row = spark.range(1).select(
        round_ratio(F.lit(-1), F.lit(20), 1).alias("neg_half"),
        round_ratio(F.lit(1), F.lit(0), 1).alias("by_zero"),
        round_ratio(F.lit(5), F.lit(-2), 0).alias("neg_den"),
    ).first()
    assert row["neg_half"] == -0.1
    assert row["by_zero"] is None
    assert row["neg_den"] == -3.0


def test_benchmark_bands_and_grade(spark):
    waits = [
        wait(1, 1, 1, 1, pct="90.0"), wait(2, 1, 1, 2, pct="89.9"), wait(3, 1, 1, 3, pct="70.0"),
        wait(4, 1, 1, 4, pct="69.9"), wait(5, 1, 1, 5, pct=None),
        # Shows 90.0 once rounded, but the exact mean 89.95 grades B.
        wait(6, 2, 1, 1, pct="89.9"), wait(7, 2, 1, 2, pct="90.0"),
        wait(8, 3, 1, 1, pct=None),
    ]
    wh = warehouse(spark, [hospital(1), hospital(2), hospital(3)], waits)
    rows = {r["hospital_id"]: r for r in A.hospital_scorecard(wh).collect()}
    assert (rows[1]["records_met_benchmark"], rows[1]["records_near_miss"], rows[1]["records_missed_benchmark"]) == (1, 2, 1)
    assert rows[2]["overall_benchmark_pct"] == 90.0 and rows[2]["performance_grade"] == "B"
    assert rows[3]["overall_benchmark_pct"] is None and rows[3]["performance_grade"] == "F"
    detail = {r["record_id"]: r["benchmark_status"] for r in A.wait_detail(wh).collect()}
    assert [detail[i] for i in (1, 2, 3, 4, 5)] == ["Met", "Near-Miss", "Near-Miss", "Missed", "Missed"]


def test_financial_coverage_classes(spark):
    fins = [financial(2, p) for p in range(1, 5)] + [financial(3, p) for p in range(1, 6)]
    wh = warehouse(spark, [hospital(1), hospital(2), hospital(3)], [wait(1, 1, 1, 1)], fins)
    rows = {r["hospital_id"]: r for r in A.financial_coverage(wh).collect()}
    assert (rows[1]["data_status"], rows[1]["avg_budget_millions"]) == ("No financial data", 0.0)
    assert rows[2]["data_status"] == "Partial data"
    assert rows[3]["data_status"] == "Complete" and rows[3]["avg_budget_millions"] == 1.0


def test_spend_per_patient_without_patients_or_budget(spark):
    fins = [financial(1, 1, budget=0, spend=500), financial(2, 1, budget=1000, spend=1500)]
    wh = warehouse(spark, [hospital(1), hospital(2)], [wait(1, 2, 1, 1, patients=3)], fins)
    rows = {r["hospital_name"]: r for r in A.spend_per_patient(wh).collect()}
    none = rows["Test Hospital 1"]
    assert none["patients_treated"] is None and none["spend_per_patient_cad"] is None
    assert none["budget_variance_pct"] is None and none["budget_status"] == "Over Budget"
    some = rows["Test Hospital 2"]
    assert some["spend_per_patient_cad"] == 500.0 and some["budget_variance_pct"] == 50.0


def test_most_improved_needs_both_years(spark):
    waits = [wait(1, 1, 1, 1, pct="50.0"), wait(2, 1, 1, 10, pct="70.0"), wait(3, 2, 1, 10, pct="99.0")]
    wh = warehouse(spark, [hospital(1), hospital(2)], waits)
    rows = A.most_improved(wh).collect()
    assert len(rows) == 1
    assert rows[0]["benchmark_pct_gained"] == 20.0 and rows[0]["improvement_category"] == "Major Improvement"


def test_rank_ties(spark):
    waits = [wait(1, 1, 1, 1, p90="50.0"), wait(2, 2, 1, 1, p90="50.0"), wait(3, 3, 1, 1, p90="40.0")]
    wh = warehouse(spark, [hospital(1), hospital(2), hospital(3)], waits)
    rows = sorted(A.hospital_ranks(wh).collect(), key=lambda r: r["row_num_in_province"])
    assert [r["rank_in_province"] for r in rows] == [1, 1, 3]
    assert [r["dense_rank_in_province"] for r in rows] == [1, 1, 2]
    assert [r["row_num_in_province"] for r in rows] == [1, 2, 3]


def test_previous_year_skips_missing_years(spark):
    waits = [wait(1, 1, 1, 1, p90="10.0"), wait(2, 1, 1, 3, p90="30.0")]
    wh = warehouse(spark, [hospital(1)], waits)
    rows = {r["fiscal_year_label"]: r for r in A.province_yoy(wh).collect()}
    assert rows["2016-17"]["prev_year_p90"] == 10.0 and rows["2016-17"]["yoy_change_days"] == 20.0


def test_rolling_and_cumulative_means(spark):
    waits = [wait(1, 1, 1, 1, p90="10.0"), wait(2, 1, 1, 2, p90="20.0"), wait(3, 1, 1, 3, p90="60.0")]
    rows = A.rolling_trend(warehouse(spark, [hospital(1)], waits)).collect()
    assert [r["rolling_3yr_avg"] for r in rows] == [15.0, 30.0, 40.0]
    assert [r["cumulative_avg"] for r in rows] == [10.0, 15.0, 30.0]


def test_quartiles_need_enough_rows(spark):
    waits, rid = [], 0
    for h in range(1, 7):
        for k in range(20 if h < 6 else 19):
            rid += 1
            waits.append(wait(rid, h, 1 + k % 2, 1 + k % 10, patients=h))
    rows = A.quartile_segments(warehouse(spark, [hospital(h) for h in range(1, 7)], waits)).collect()
    assert len(rows) == 5
    assert sorted(r["volume_quartile"] for r in rows) == [1, 1, 2, 3, 4]


def test_percentiles_and_whiskers(spark):
    waits = [wait(i + 1, 1, 1, 1 + i, p90=v) for i, v in enumerate(["10.0", "20.0", "30.0", "40.0"])]
    row = Q.wait_distribution(warehouse(spark, [hospital(1)], waits)).where("procedure_name = 'Total hip arthroplasty'").first()
    assert (row["q1_p90"], row["median_p90"], row["q3_p90"], row["p90_of_p90"], row["iqr_days"]) == (
        17.5, 25.0, 32.5, 37.0, 15.0)
    waits = [wait(i + 1, 1, 1, 1 + i, p90=v) for i, v in enumerate(["1.0", "2.0", "3.0", "4.0", "100.0"])]
    box = Q.procedure_box_stats(warehouse(spark, [hospital(1)], waits)).first()
    assert (box["whisker_low"], box["whisker_high"], box["outlier_count"]) == (1.0, 4.0, 1)


def test_equity_gap_drops_faster_rural(spark):
    waits = [wait(1, 1, 1, 1, p90="50.0"), wait(2, 2, 1, 1, p90="40.0"), wait(3, 1, 3, 1, p90="10.0")]
    wh = warehouse(spark, [hospital(1, location="Urban"), hospital(2, location="Rural")], waits)
    assert A.equity_gap(wh).count() == 0
    from wardstats.operators.explore import national_equity_gap
    gaps = {r["procedure_name"]: r["gap_days"] for r in national_equity_gap(wh).collect()}
    assert gaps == {"Total hip arthroplasty": -10.0}


def test_staffing_repeats_per_wait_row(spark):
    waits = [wait(i, 1, i, 1) for i in (1, 2, 3)]
    wh = warehouse(spark, [hospital(1)], waits, [financial(1, 1, nurses=100)])
    assert V.vw_province_year_summary(wh).first()["total_nursing_fte"] == 300
    assert V.vw_province_year_summary(wh, dedupe_financials=True).first()["total_nursing_fte"] == 100
    assert V.vw_hospital_performance_card(wh).first()["wait_time_variability"] == 0.0
    one = warehouse(spark, [hospital(1)], [wait(1, 1, 1, 1)])
    assert V.vw_hospital_performance_card(one).first()["wait_time_variability"] is None


def test_long_wait_filters_differ_between_200_and_200_5(spark):
    waits = [wait(1, 1, 1, 1, p90="200.0"), wait(2, 1, 1, 2, p90="200.4"), wait(3, 1, 1, 3, p90="200.5")]
    wh = warehouse(spark, [hospital(1)], waits)
    assert A.long_waits_rounded(wh).count() == 1
    assert A.long_waits(wh).count() == 2


def test_load_keeps_earliest_and_quarantines(spark):
    early = datetime.datetime(2015, 6, 1)
    waits = [
        wait(1, 1, 1, 1, p90="20.0", submitted=datetime.datetime(2015, 9, 1)),
        wait(1, 1, 1, 1, p90="10.0", submitted=early),
        wait(1, 1, 1, 1, p90="10.0", submitted=early),
        wait(2, 99, 1, 1),
        wait(3, 1, 1, 1, pct="100.1"),
        wait(4, 1, 1, 11),
        wait(5, 1, 1, 1, patients=-1, pct="100.1"),
    ]
    wh, quarantine = clean(extracts(spark, [hospital(1), hospital(1)], waits))
    loaded = wh.wait_times.collect()
    assert len(loaded) == 1 and float(loaded[0]["p90_wait_days"]) == 10.0
    reasons = {r["record_id"]: r["reason"] for r in quarantine["fact_wait_times"].collect()}
    assert reasons == {2: "unknown_hospital", 3: "pct_out_of_range", 4: "unknown_period",
                       5: "negative_patient_count"}
    assert wh.hospitals.count() == 1


def test_dashboard_filters_and_search(spark):
    hospitals = [hospital(1, name="Hôpital Général", province="QC"), hospital(2, name="General Hospital")]
    waits = [wait(1, 1, 1, 7, pct="50.0"), wait(2, 2, 3, 8, pct="70.0")]
    wh = warehouse(spark, hospitals, waits)
    assert {r["hospital_id"] for r in D.hospital_search(wh, "GENERAL").collect()} == {2}
    assert {r["hospital_id"] for r in D.hospital_search(wh, "général").collect()} == {1}
    assert D.hospital_search(wh, "").count() == 2
    sliced = D.province_slice(wh, year=2020, category="Orthopaedic").collect()
    assert [(r["province"], r["benchmark_pct"]) for r in sliced] == [("Quebec", 50.0)]


def test_quartile_direction_can_be_fixed(spark):
    waits, rid = [], 0
    for h, pct in zip(range(1, 5), ("95.0", "85.0", "75.0", "65.0")):
        for k in range(20):
            rid += 1
            waits.append(wait(rid, h, 1 + k % 2, 1 + k % 10, pct=pct))
    wh = warehouse(spark, [hospital(h) for h in range(1, 5)], waits)
    default = {r["avg_benchmark_pct"]: r["performance_quartile"] for r in A.quartile_segments(wh).collect()}
    fixed = {r["avg_benchmark_pct"]: r["performance_quartile"]
             for r in A.quartile_segments(wh, fix_direction=True).collect()}
    assert default == {95.0: 1, 85.0: 2, 75.0: 3, 65.0: 4}
    assert fixed == {95.0: 4, 85.0: 3, 75.0: 2, 65.0: 1}


def test_recovery_status_follows_the_rounded_means(spark):
    # Hospital 1: 90.13 before and 90.10 after both show as 90.1, a full recovery. Hospital 2 is five points short.
    waits = [wait(i, 1, 1, period, pct=pct) for i, (period, pct) in enumerate(
        [(4, "90.1"), (5, "90.1"), (6, "90.2"), (7, "80.0"), (9, "90.1")])]
    waits += [wait(10 + i, 2, 1, period, pct=pct) for i, (period, pct) in enumerate(
        [(5, "90.0"), (6, "90.1"), (8, "70.0"), (9, "85.1")])]
    waits += [wait(20 + i, 3, 1, period, pct=None) for i, period in enumerate((5, 7, 9))]
    got = {r["recovery_status"]: r["hospital_count"] for r in A.recovery_cohorts(
        warehouse(spark, [hospital(1), hospital(2), hospital(3)], waits)).collect()}
    assert got == {"Full Recovery": 1, "Near Recovery": 1, "Still Lagging": 1}
