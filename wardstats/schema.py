"""Table schemas, keys and row rules of the wait-time and finance warehouse.

Everything here is data: the readers, the loader and the quality checks all
derive their behaviour from these declarations, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIODS = "dim_periods"
PROCEDURES = "dim_procedures"
HOSPITALS = "dim_hospitals"
WAIT_TIMES = "fact_wait_times"
FINANCIALS = "fact_financials"

# Load order: dimensions before the facts that reference them.
TABLE_NAMES = (PERIODS, PROCEDURES, HOSPITALS, WAIT_TIMES, FINANCIALS)
DIMENSIONS = (PERIODS, PROCEDURES, HOSPITALS)
FACTS = (WAIT_TIMES, FINANCIALS)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    PERIODS: _struct(
        ("period_id", T.IntegerType()),
        ("fiscal_year", T.ShortType()),
        ("fiscal_year_label", T.StringType()),
        ("is_covid_period", T.BooleanType()),
        ("is_post_covid", T.BooleanType()),
    ),
    PROCEDURES: _struct(
        ("procedure_id", T.IntegerType()),
        ("code", T.StringType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("benchmark_50_days", T.ShortType()),
        ("benchmark_90_days", T.ShortType()),
        ("complexity", T.StringType()),
        ("requires_specialist", T.BooleanType()),
    ),
    HOSPITALS: _struct(
        ("hospital_id", T.LongType()),
        ("hospital_name", T.StringType()),
        ("province_code", T.StringType()),
        ("province_name", T.StringType()),
        ("health_region", T.StringType()),
        ("city", T.StringType()),
        ("hospital_type", T.StringType()),
        ("urban_rural", T.StringType()),
        ("bed_count", T.ShortType()),
        ("established_year", T.ShortType()),
    ),
    WAIT_TIMES: _struct(
        ("record_id", T.LongType()),
        ("hospital_id", T.LongType()),
        ("procedure_id", T.IntegerType()),
        ("period_id", T.IntegerType()),
        ("patient_count", T.IntegerType()),
        ("p50_wait_days", T.DecimalType(7, 1)),
        ("p90_wait_days", T.DecimalType(7, 1)),
        ("pct_within_benchmark", T.DecimalType(5, 1)),
        ("data_completeness", T.StringType()),
        # Submission times carry no zone, so they stay zone-free end to end.
        ("submitted_at", T.TimestampNTZType()),
        ("source_file", T.StringType()),
    ),
    FINANCIALS: _struct(
        ("hospital_id", T.LongType()),
        ("period_id", T.IntegerType()),
        ("fiscal_year", T.ShortType()),
        ("total_budget_cad", T.LongType()),
        ("actual_spend_cad", T.LongType()),
        ("nursing_fte", T.ShortType()),
        ("physician_fte", T.ShortType()),
        ("admin_fte", T.ShortType()),
        ("or_rooms", T.ShortType()),
    ),
}

WAIT_COLUMNS = tuple(SCHEMAS[WAIT_TIMES].fieldNames())

# Primary keys. Facts keep one row per key; dimensions hold verbatim repeats.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    PERIODS: ("period_id",),
    PROCEDURES: ("procedure_id",),
    HOSPITALS: ("hospital_id",),
    WAIT_TIMES: ("record_id",),
    FINANCIALS: ("hospital_id", "period_id"),
}

UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    PERIODS: ("fiscal_year",),
    PROCEDURES: ("code",),
}

# Which row wins among passing rows that share a primary key: the first in this order.
KEEP_ORDER: dict[str, tuple[str, ...]] = {
    WAIT_TIMES: ("submitted_at",),
}

# Values for columns an extract omits entirely (an explicit NULL stays NULL).
DEFAULTS: dict[str, dict[str, object]] = {
    PERIODS: {"is_covid_period": False, "is_post_covid": False},
    PROCEDURES: {"requires_specialist": True},
    WAIT_TIMES: {"data_completeness": "Complete"},
}

# Comments that published tables carry: on the table itself (None) and on its columns.
COMMENTS: dict[str, dict[str | None, str]] = {
    WAIT_TIMES: {
        None: "Primary fact table. One row per hospital-procedure-year combination. "
              "Modelled after CIHI Wait Times for Priority Procedures dataset.",
        "p90_wait_days": "90th percentile wait time in days. CIHI benchmark is measured at this percentile.",
        "pct_within_benchmark": "Percentage of patients who received care within the CIHI benchmark target.",
    },
}

# Enumerations of the schema (exact case).
HOSPITAL_TYPES = ("Teaching", "Community", "Rural", "Specialty")
LOCATIONS = ("Urban", "Rural")
COMPLEXITIES = ("low", "high", "urgent")

MAX_HOSPITAL_NAME = 120
MAX_PERIOD_LABEL = 10
MAX_COMPLETENESS = 10


@dataclass(frozen=True)
class RowRule:
    """A CHECK-style rule: ``violated`` is true when a row breaks it; NULL never does."""

    table: str
    column: str
    check: str
    reason: str
    violated: Callable[[], Column]

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.check}"

    def violation(self) -> Column:
        return F.coalesce(self.violated(), F.lit(False))


def _longer_than(column: str, limit: int) -> Callable[[], Column]:
    return lambda: F.char_length(F.col(column)) > limit


def _not_in(column: str, values: tuple[str, ...]) -> Callable[[], Column]:
    return lambda: ~F.col(column).isin(*values)


# In the order a row is checked; the first broken rule is the row's reason.
ROW_RULES: tuple[RowRule, ...] = (
    RowRule(HOSPITALS, "hospital_name", "max_length", "name_too_long",
            _longer_than("hospital_name", MAX_HOSPITAL_NAME)),
    RowRule(HOSPITALS, "hospital_type", "enum", "invalid_hospital_type",
            _not_in("hospital_type", HOSPITAL_TYPES)),
    RowRule(HOSPITALS, "urban_rural", "enum", "invalid_urban_rural",
            _not_in("urban_rural", LOCATIONS)),
    RowRule(HOSPITALS, "bed_count", "positive", "non_positive_beds",
            lambda: F.col("bed_count") <= 0),
    RowRule(PROCEDURES, "complexity", "enum", "invalid_complexity",
            _not_in("complexity", COMPLEXITIES)),
    RowRule(PERIODS, "fiscal_year_label", "max_length", "label_too_long",
            _longer_than("fiscal_year_label", MAX_PERIOD_LABEL)),
    RowRule(WAIT_TIMES, "patient_count", "non_negative", "negative_patient_count",
            lambda: F.col("patient_count") < 0),
    RowRule(WAIT_TIMES, "pct_within_benchmark", "range", "pct_out_of_range",
            lambda: (F.col("pct_within_benchmark") < 0) | (F.col("pct_within_benchmark") > 100)),
    RowRule(WAIT_TIMES, "data_completeness", "max_length", "completeness_too_long",
            _longer_than("data_completeness", MAX_COMPLETENESS)),
)


@dataclass(frozen=True)
class Reference:
    """A foreign key from a fact column to a dimension's id column."""

    table: str
    column: str
    dimension: str
    reason: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


# In the order a fact row is checked, after its row rules.
REFERENCES: tuple[Reference, ...] = (
    Reference(WAIT_TIMES, "hospital_id", HOSPITALS, "unknown_hospital"),
    Reference(WAIT_TIMES, "procedure_id", PROCEDURES, "unknown_procedure"),
    Reference(WAIT_TIMES, "period_id", PERIODS, "unknown_period"),
    Reference(FINANCIALS, "hospital_id", HOSPITALS, "unknown_hospital"),
    Reference(FINANCIALS, "period_id", PERIODS, "unknown_period"),
)


def rules_for(table: str) -> tuple[RowRule, ...]:
    return tuple(r for r in ROW_RULES if r.table == table)


def references_for(table: str) -> tuple[Reference, ...]:
    return tuple(r for r in REFERENCES if r.table == table)
