"""Streaming loads equal the batch load whatever the arrival order, across a restart."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pyarrow.parquet as pq

from tests.builders import extracts, hospital, wait
from tests.conftest import assert_same_rows, data_root
from wardstats import schema as S
from wardstats.operators.reference_sql import reference_sql
from wardstats.plans.load import clean, read_warehouse, load_warehouse
from wardstats.sources.extracts import read_extracts
from wardstats.streaming.submissions import (
    SubmissionLoader,
    SubmissionMonitor,
    run_to_end,
    submission_stream,
)

CHUNKS = 6


def _split_submissions(extract_dir: str, folder: str) -> list[str]:
    """Writes the wait extract as several files, newest submissions first, so revisions precede originals."""
    table = pq.read_table(os.path.join(extract_dir, f"{S.WAIT_TIMES}.parquet"))
    table = table.sort_by([("submitted_at", "descending")])
    size = -(-table.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        path = os.path.join(folder, f"part-{i:02d}.parquet.pending")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _release(paths: list[str]) -> None:
    for p in paths:
        os.rename(p, p.removesuffix(".pending"))


def test_incremental_load_matches_batch_load(spark):
    extract_dir = os.path.join(data_root(), "odd")
    scratch = tempfile.mkdtemp(prefix="wardstats-stream-")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    pending = _split_submissions(extract_dir, incoming)

    location = os.path.join(scratch, "warehouse")
    load_warehouse(spark, read_extracts(spark, extract_dir), location)
    dims = read_warehouse(spark, location)

    _release(pending[:3])
    first = SubmissionLoader(dims, os.path.join(scratch, "state"))
    run_to_end(first, submission_stream(spark, incoming, max_files_per_trigger=1))

    _release(pending[3:])
    resumed = SubmissionLoader(dims, os.path.join(scratch, "state"))
    run_to_end(resumed, submission_stream(spark, incoming, max_files_per_trigger=1))

    batch, quarantine = clean(read_extracts(spark, extract_dir))
    assert_same_rows(resumed.loaded().toPandas(), batch.wait_times.toPandas())
    assert resumed.quarantined().count() == quarantine[S.WAIT_TIMES].count()

    con = duckdb.connect()
    for name in S.TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{extract_dir}/{name}.parquet')")
    expected = con.execute(reference_sql("streaming_province_year_compliance")).fetchdf()
    assert_same_rows(resumed.province_year().toPandas(), expected)

    # Running again with nothing new changes nothing.
    run_to_end(resumed, submission_stream(spark, incoming))
    assert_same_rows(resumed.province_year().toPandas(), expected)

    monitor = SubmissionMonitor(read_extracts(spark, extract_dir).periods, os.path.join(scratch, "monitor"))
    for query in monitor.start(submission_stream(spark, incoming, max_files_per_trigger=2)):
        query.awaitTermination()
    expected = con.execute(reference_sql("submission_monitor_monthly")).fetchdf()
    assert_same_rows(monitor.result(spark).toPandas(), expected)


def _arrive(spark, loader: SubmissionLoader, incoming: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, S.SCHEMAS[S.WAIT_TIMES]).coalesce(1).write.mode("append").parquet(incoming)
    run_to_end(loader, submission_stream(spark, incoming))


def test_batches_are_merged_without_state_per_record(spark, tmp_path):
    """Made-up submissions: a later batch brings an earlier and a later version of stored records."""
    early, late = datetime.datetime(2015, 1, 1), datetime.datetime(2019, 1, 1)
    load_warehouse(spark, extracts(spark, [hospital(1), hospital(2, province="QC")], []), f"{tmp_path}/warehouse")
    loader = SubmissionLoader(read_warehouse(spark, f"{tmp_path}/warehouse"), f"{tmp_path}/state")
    _arrive(spark, loader, f"{tmp_path}/in", [wait(1, 1, 1, 2, "10.0"), wait(2, 1, 1, 2, "30.0"), wait(3, 9, 1, 2)])
    _arrive(spark, loader, f"{tmp_path}/in", [wait(1, 2, 1, 2, "50.0", submitted=early), wait(2, 2, 1, 2, submitted=late)])
    assert sorted((r.record_id, r.hospital_id) for r in loader.loaded().collect()) == [(1, 2), (2, 1)]
    figures = {r.province_code: (r.records, r.total_patients, r.avg_p90_wait_days) for r in loader.province_year().collect()}
    assert figures == {"ON": (1, 10, 30.0), "QC": (1, 10, 50.0)}
    assert loader.quarantined().count() == 1
    assert not os.path.exists(f"{tmp_path}/state/checkpoint/state")
