"""Reading the five raw extracts with their declared schemas."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats import schema as S


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extracts:
    """The raw tables as delivered: typed, but neither validated nor deduplicated.

    Tables named in ``missing`` weren't delivered and are empty.
    """

    periods: DataFrame
    procedures: DataFrame
    hospitals: DataFrame
    wait_times: DataFrame
    financials: DataFrame
    missing: frozenset[str] = frozenset()

    def table(self, name: str) -> DataFrame:
        return {
            S.PERIODS: self.periods,
            S.PROCEDURES: self.procedures,
            S.HOSPITALS: self.hospitals,
            S.WAIT_TIMES: self.wait_times,
            S.FINANCIALS: self.financials,
        }[name]

    def items(self):
        return [(name, self.table(name)) for name in S.TABLE_NAMES]


def table_path(extract_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{extract_dir.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{extract_dir.rstrip('/')}/{name}"


def read_table(spark: SparkSession, extract_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table with its declared schema; columns in schema order.

    ``fmt`` is ``parquet`` (``<dir>/<name>.parquet``) or ``csv`` (a header CSV
    file or folder ``<dir>/<name>``, where an empty field reads as NULL).
    """
    schema = S.SCHEMAS[name]
    path = table_path(extract_dir, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = read_csv(spark, path, name)
    else:
        raise ValueError(f"unsupported extract format: {fmt}")
    return df.select(*schema.fieldNames())


def with_defaults(df: DataFrame, name: str) -> DataFrame:
    """Adds the table's columns that ``df`` lacks: schema defaults where declared, else NULL."""
    schema = S.SCHEMAS[name]
    defaults = S.DEFAULTS.get(name, {})
    present = set(df.columns)
    missing = [
        F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in present
    ]
    return df.select(*df.columns, *missing) if missing else df


# Stands for an unquoted empty field while reading, so that quoted empty text isn't taken for NULL.
NO_VALUE = "\x00"


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a line of the CSV may end within a field: it has an odd number of quotes, or a carriage return inside."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not lines.where((quotes % 2 == 1) | F.col("value").rlike("\r.") | F.col("value").contains("\r\r")).isEmpty()


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A header CSV with the table's schema. Whole-number money written as ``12345.0`` still reads.

    Text is read as written (blanks, doubled quotes and line breaks within quotes kept); an unquoted empty field is
    NULL. Columns the file omits take their defaults. Large files are split between tasks, unless text in them holds line
    breaks: then each file is read by one task, and large extracts should come as folders of files.
    """
    schema = S.SCHEMAS[name]
    as_text = with_defaults(
        spark.read.option("header", True).option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", _breaks_lines(spark, path)).option("escape", '"').option("nullValue", NO_VALUE).option("emptyValue", "")
        .csv(path),
        name,
    )
    casts = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("long", "integer", "short"):
            # Integral columns may arrive as "12345.0"; go through decimal so no value is lost.
            c = c.cast("decimal(38,6)").cast(field.dataType)
        elif field.dataType.typeName() == "boolean":
            c = F.lower(c).cast("boolean")
        else:
            c = c.cast(field.dataType)
        casts.append(c.alias(field.name))
    return as_text.select(*casts)


def _files_at(spark: SparkSession, path: str) -> list:
    """The status of the file or folder at ``path`` in whichever file system holds it; empty if there is none."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return list(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or [])


def read_extracts(spark: SparkSession, extract_dir: str, fmt: str = "parquet") -> Extracts:
    """The raw tables of a folder. Those that it lacks are skipped with a warning; a folder without any is an error."""
    missing = frozenset(name for name in S.TABLE_NAMES if not _files_at(spark, table_path(extract_dir, name, fmt)))
    if len(missing) == len(S.TABLE_NAMES):
        raise FileNotFoundError(f"no extracts in {extract_dir}")
    for name in sorted(missing):
        log.warning("%s has no extract of %s; the table stays empty", extract_dir, name)
    tables = (
        spark.createDataFrame([], S.SCHEMAS[name]) if name in missing else read_table(spark, extract_dir, name, fmt)
        for name in S.TABLE_NAMES
    )
    return Extracts(*tables, missing)


def extract_fingerprint(spark: SparkSession, extract_dir: str, fmt: str = "parquet") -> str:
    """A fingerprint of the extract files' paths, sizes and modification times; their contents are not read.

    Extracts that are single files are looked up directly; only folders need a distributed listing.
    """
    facts, folders = [], []
    for name in S.TABLE_NAMES:
        found = _files_at(spark, table_path(extract_dir, name, fmt))
        if not found:
            facts.append(f"no {name}")
        elif len(found) == 1 and found[0].isFile():
            facts.append(f"{found[0].getPath()} {found[0].getLen()} {found[0].getModificationTime()}")
        else:
            folders.append(table_path(extract_dir, name, fmt))
    if folders:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
        facts.append(str(files.agg(
            F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))
    return hashlib.sha256("\n".join(facts).encode()).hexdigest()[:32]
