"""Runnable jobs: each takes a Spark session and an extract folder.

A job opens the loaded warehouse of the extract folder (loading it on first
use) and runs one analysis at its default parameters. These are the entry
points for schedulers and notebooks; the analyses themselves live in
:mod:`wardstats.operators` and take a :class:`~wardstats.plans.load.Warehouse`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardstats import schema as S
from wardstats.operators import access
from wardstats.operators import analyses as A
from wardstats.operators import approx as AP
from wardstats.operators import dashboard as D
from wardstats.operators import explore as E
from wardstats.operators import hospitals as H
from wardstats.operators import quality as Q
from wardstats.operators import quantiles as QT
from wardstats.operators import reporting as R
from wardstats.operators import efficiency, peers, slices, staffing
from wardstats.operators import views as V
from wardstats.plans import deliveries, lookup, repair
from wardstats.plans import layout as L
from wardstats.plans.catalog import data_dictionary, publish_tables
from wardstats.plans.load import open_dimensions, open_warehouse, run_load, warehouse_dir, warehouse_location
from wardstats.sources.extracts import read_extracts, table_path
from wardstats.streaming.submissions import SubmissionLoader, SubmissionMonitor, run_to_end, submission_stream


def province_capacity(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.province_capacity(open_warehouse(spark, extract_dir))


def hospital_mix(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.hospital_mix(open_warehouse(spark, extract_dir))


def procedure_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.procedure_waits(open_warehouse(spark, extract_dir))


def annual_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.annual_summary(open_warehouse(spark, extract_dir))


def provinces_missing_benchmark(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.provinces_missing_benchmark(open_warehouse(spark, extract_dir))


def era_comparison(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.era_comparison(open_warehouse(spark, extract_dir))


def wait_detail(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.wait_detail(open_warehouse(spark, extract_dir))


def hospital_scorecard(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.hospital_scorecard(open_warehouse(spark, extract_dir))


def worst_province_procedures(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.worst_province_procedures(open_warehouse(spark, extract_dir))


def financial_coverage(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.financial_coverage(open_warehouse(spark, extract_dir))


def spend_per_patient(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.spend_per_patient(open_warehouse(spark, extract_dir))


def province_tiers(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.province_tiers(open_warehouse(spark, extract_dir))


def most_improved(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.most_improved(open_warehouse(spark, extract_dir))


def above_province_average(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.above_province_average(open_warehouse(spark, extract_dir))


def offers_all_procedures(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.offers_all_procedures(open_warehouse(spark, extract_dir))


def cumulative_patients(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.cumulative_patients(open_warehouse(spark, extract_dir))


def hospital_ranks(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.hospital_ranks(open_warehouse(spark, extract_dir))


def province_yoy(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.province_yoy(open_warehouse(spark, extract_dir))


def rolling_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.rolling_trend(open_warehouse(spark, extract_dir))


def quartile_segments(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.quartile_segments(open_warehouse(spark, extract_dir))


def gap_to_best_year(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.gap_to_best_year(open_warehouse(spark, extract_dir))


def recovery_cohorts(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.recovery_cohorts(open_warehouse(spark, extract_dir))


def category_pivot(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.category_pivot(open_warehouse(spark, extract_dir))


def equity_gap(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.equity_gap(open_warehouse(spark, extract_dir))


def province_average_wait(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.province_average_wait(open_warehouse(spark, extract_dir))


def long_waits_rounded(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.long_waits_rounded(open_warehouse(spark, extract_dir))


def long_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.long_waits(open_warehouse(spark, extract_dir))


def hospitals_with_long_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.hospitals_with_long_waits(open_warehouse(spark, extract_dir))


def recent_long_waits_raw(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.recent_long_waits_raw(open_warehouse(spark, extract_dir))


def recent_long_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.recent_long_waits(open_warehouse(spark, extract_dir))


def financial_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    return A.financial_trend(open_warehouse(spark, extract_dir))


# ---------------------------------------------------------------------------
# Loading, checks and profiles
# ---------------------------------------------------------------------------


def load_warehouse(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Loads the extracts (replacing any earlier load) and reports rows read, quarantined, skipped and loaded."""
    _, report = run_load(spark, extract_dir)
    return report


def quarantine_wait_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.quarantine_wait_rows(spark, warehouse_dir(spark, extract_dir))


def check_row_rules(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.check_row_rules(read_extracts(spark, extract_dir))


def check_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.check_keys(read_extracts(spark, extract_dir))


def check_foreign_keys(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.check_foreign_keys(read_extracts(spark, extract_dir))


def table_shapes(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.table_shapes(read_extracts(spark, extract_dir))


def column_info(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.column_info(read_extracts(spark, extract_dir))


def describe_numeric(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.describe_numeric(read_extracts(spark, extract_dir))


def null_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.null_counts(read_extracts(spark, extract_dir))


def duplicate_key_counts(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.duplicate_key_counts(read_extracts(spark, extract_dir))


def record_revisions(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.record_revisions(read_extracts(spark, extract_dir))


def late_submissions(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.late_submissions(read_extracts(spark, extract_dir))


def duplicate_cell_submissions(spark: SparkSession, extract_dir: str) -> DataFrame:
    return Q.duplicate_cell_submissions(open_warehouse(spark, extract_dir))


# ---------------------------------------------------------------------------
# Views and dashboard datasets
# ---------------------------------------------------------------------------


def vw_province_year_summary(spark: SparkSession, extract_dir: str) -> DataFrame:
    return V.register_view(open_warehouse(spark, extract_dir), "vw_province_year_summary")


def vw_hospital_performance_card(spark: SparkSession, extract_dir: str) -> DataFrame:
    return V.register_view(open_warehouse(spark, extract_dir), "vw_hospital_performance_card")


def vw_procedure_year_detail(spark: SparkSession, extract_dir: str) -> DataFrame:
    return V.register_view(open_warehouse(spark, extract_dir), "vw_procedure_year_detail")


def vw_urban_rural_equity(spark: SparkSession, extract_dir: str) -> DataFrame:
    return V.register_view(open_warehouse(spark, extract_dir), "vw_urban_rural_equity")


def register_bi_views(spark: SparkSession, extract_dir: str) -> DataFrame:
    return V.register_bi_views(open_warehouse(spark, extract_dir))


def national_kpis(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.national_kpis(open_warehouse(spark, extract_dir))


def compliance_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.compliance_trend(open_warehouse(spark, extract_dir))


def province_ranking(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.province_ranking(open_warehouse(spark, extract_dir))


def province_category(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.province_category(open_warehouse(spark, extract_dir))


def procedure_vs_target(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.procedure_vs_target(open_warehouse(spark, extract_dir))


def urban_rural_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.urban_rural_waits(open_warehouse(spark, extract_dir))


def hospital_table(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.hospital_table(open_warehouse(spark, extract_dir))


def top_bottom_provinces(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.top_bottom_provinces(open_warehouse(spark, extract_dir))


def province_slice(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.province_slice(open_warehouse(spark, extract_dir))


def province_rank_yoy(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.province_rank_yoy(open_warehouse(spark, extract_dir))


def procedure_volume_vs_compliance(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.procedure_volume_vs_compliance(open_warehouse(spark, extract_dir))


def equity_heatmap(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.equity_heatmap(open_warehouse(spark, extract_dir))


def hospital_search(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.hospital_search(open_warehouse(spark, extract_dir))


def beds_vs_wait(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.beds_vs_wait(open_warehouse(spark, extract_dir))


def filter_options(spark: SparkSession, extract_dir: str) -> DataFrame:
    return D.filter_options(open_warehouse(spark, extract_dir))


def refresh_dashboard_extracts(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return D.refresh_dashboard_extracts(wh, f"{warehouse_dir(spark, extract_dir)}/dashboard")


# ---------------------------------------------------------------------------
# Exploration, distributions and approximations
# ---------------------------------------------------------------------------


def national_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    return E.national_trend(open_warehouse(spark, extract_dir))


def national_equity_gap(spark: SparkSession, extract_dir: str) -> DataFrame:
    return E.national_equity_gap(open_warehouse(spark, extract_dir))


def volume_vs_performance(spark: SparkSession, extract_dir: str) -> DataFrame:
    return E.volume_vs_performance(open_warehouse(spark, extract_dir))


def province_year_heatmap(spark: SparkSession, extract_dir: str) -> DataFrame:
    return E.province_year_heatmap(open_warehouse(spark, extract_dir))


def wait_distribution(spark: SparkSession, extract_dir: str) -> DataFrame:
    return QT.wait_distribution(open_warehouse(spark, extract_dir))


def procedure_box_stats(spark: SparkSession, extract_dir: str) -> DataFrame:
    return QT.procedure_box_stats(open_warehouse(spark, extract_dir))


def wait_outlier_rows(spark: SparkSession, extract_dir: str) -> DataFrame:
    return QT.wait_outlier_rows(open_warehouse(spark, extract_dir))


def approx_wait_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    return QT.approx_wait_quantiles(open_warehouse(spark, extract_dir))


def approx_reporting_hospitals(spark: SparkSession, extract_dir: str) -> DataFrame:
    return AP.approx_reporting_hospitals(open_warehouse(spark, extract_dir))


# ---------------------------------------------------------------------------
# Fair comparisons, forecasts, access and completeness
# ---------------------------------------------------------------------------


def case_mix_adjusted_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return H.case_mix_adjusted_waits(open_warehouse(spark, extract_dir))


def forecast_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    return H.forecast_waits(open_warehouse(spark, extract_dir))


def hospital_year_mart(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return H.write_hospital_year_mart(wh, f"{wh.location}/marts/hospital_year")


def flash_estimate(spark: SparkSession, extract_dir: str) -> DataFrame:
    return H.flash_estimate(open_warehouse(spark, extract_dir))


def staffing_effects(spark: SparkSession, extract_dir: str) -> DataFrame:
    return staffing.staffing_effects(open_warehouse(spark, extract_dir))


def efficiency_scores(spark: SparkSession, extract_dir: str) -> DataFrame:
    return efficiency.efficiency_scores(open_warehouse(spark, extract_dir))


def peer_hospitals(spark: SparkSession, extract_dir: str) -> DataFrame:
    return peers.peer_hospitals(open_warehouse(spark, extract_dir))


def regional_access_report(spark: SparkSession, extract_dir: str) -> DataFrame:
    return access.regional_access_report(open_warehouse(spark, extract_dir))


def reporting_gaps(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.reporting_gaps(open_warehouse(spark, extract_dir))


def revision_impact(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.revision_impact(open_warehouse(spark, extract_dir), read_extracts(spark, extract_dir))


def wait_change_causes(spark: SparkSession, extract_dir: str) -> DataFrame:
    return R.wait_change_causes(open_warehouse(spark, extract_dir))


def wait_percentile_slices(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Summarises the loaded wait rows and answers every slice from the summary."""
    wh = open_warehouse(spark, extract_dir)
    slices.add_wait_counts(wh, wh.wait_times, f"{wh.location}/wait_counts", mode="overwrite")
    return slices.wait_slices(spark, f"{wh.location}/wait_counts")


# ---------------------------------------------------------------------------
# Repairs, deliveries and the data dictionary
# ---------------------------------------------------------------------------


def repair_hospitals(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return repair.repair_hospitals(wh, read_extracts(spark, extract_dir), f"{wh.location}/repaired")


def append_yearly_submissions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Appends the extract's submissions to an empty wait table, one delivery for each year of receipt."""
    wh = open_warehouse(spark, extract_dir)
    waits = read_extracts(spark, extract_dir).wait_times
    return deliveries.append_yearly_submissions(wh, waits, f"{wh.location}/appended/{uuid.uuid4().hex}")


def publish_data_dictionary(spark: SparkSession, extract_dir: str) -> DataFrame:
    publish_tables(spark, open_warehouse(spark, extract_dir).location, analyze=False)
    return data_dictionary(spark)


# ---------------------------------------------------------------------------
# Layout, subsets, export and statistics
# ---------------------------------------------------------------------------


def write_clustered_wait_times(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return L.write_clustered(wh.wait_times, f"{warehouse_dir(spark, extract_dir)}/clustered/{S.WAIT_TIMES}")


def wait_lookup_table(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Stores the wait table for lookups and reports what a lookup of each value reads."""
    wh = open_warehouse(spark, extract_dir)
    lookup.write_lookup_table(wh.wait_times, f"{wh.location}/lookup/{S.WAIT_TIMES}")
    return lookup.lookup_costs(spark, f"{wh.location}/lookup/{S.WAIT_TIMES}")


def subset_covid_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return L.subset_covid_waits(wh, f"{warehouse_dir(spark, extract_dir)}/subsets/covid_waits")


def subset_rural_waits(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return L.subset_rural_waits(wh, f"{warehouse_dir(spark, extract_dir)}/subsets/rural_waits")


def export_tables_csv(spark: SparkSession, extract_dir: str) -> DataFrame:
    wh = open_warehouse(spark, extract_dir)
    return L.export_tables_csv(wh, f"{warehouse_dir(spark, extract_dir)}/export_csv")


def table_statistics(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publishes the loaded tables with optimizer statistics and returns their column statistics."""
    wh = open_warehouse(spark, extract_dir)
    publish_tables(spark, wh.location)
    return L.table_statistics(wh, f"{wh.location}/statistics")


def table_sizes(spark: SparkSession, extract_dir: str) -> DataFrame:
    return L.table_sizes(spark, warehouse_dir(spark, extract_dir))


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def _submission_loader(spark: SparkSession, extract_dir: str) -> SubmissionLoader:
    # The stream loads the wait rows itself, so it needs the dimensions only.
    base = warehouse_location(spark, extract_dir)
    loader = SubmissionLoader(open_dimensions(spark, extract_dir, base), f"{base}/stream/submissions")
    run_to_end(loader, submission_stream(spark, table_path(extract_dir, S.WAIT_TIMES)))
    return loader


def load_wait_submissions_incremental(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Streams the wait extract through the incremental loader and returns the loaded rows."""
    return _submission_loader(spark, extract_dir).loaded()


def streaming_province_year_compliance(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Streams the wait extract and returns the continuously maintained province-year figures."""
    return _submission_loader(spark, extract_dir).province_year()


def submission_monitor_monthly(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Streams the raw wait extract through the monthly submission monitor."""
    raw = read_extracts(spark, extract_dir)
    monitor = SubmissionMonitor(raw.periods, f"{warehouse_location(spark, extract_dir)}/stream/monitor")
    for query in monitor.start(submission_stream(spark, table_path(extract_dir, S.WAIT_TIMES))):
        query.awaitTermination()
    return monitor.result(spark)
