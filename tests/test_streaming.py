"""Test that streaming results match batch results regardless of arrival order, batch size or restarts."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from muster.queries import ingest_sql, streams_sql
from muster.queries.inputs import passenger_paths
from muster.sources.tables import table_path
from muster.streaming import labels, passengers
from tests import awkward
from tests.support import assert_matches_sql

NUM_PARTS = 3


def run_stream_with_restart(build_job, data_dir, work_dir, *table_names):
    """Split tables into files and stream them in two runs, simulating a crash and restart in between.

    Deleting the last commit makes Spark replay a batch whose output was already written, as if the
    job had failed between the write and the commit. Files for the second run have much older
    modification times than those for the first.
    """
    parts_by_table = {
        name: _split_table(pq.read_table(table_path(data_dir, name)))
        for name in table_names
    }

    def write_parts(part_ids):
        for name in table_names:
            (work_dir / name).mkdir(exist_ok=True)
            for part_id in part_ids:
                pq.write_table(
                    parts_by_table[name][part_id],
                    work_dir / name / f"{part_id}.parquet",
                )
                if part_id:
                    os.utime(work_dir / name / f"{part_id}.parquet", (1e9, 1e9))

    write_parts([0])
    build_job().catch_up()
    shutil.rmtree(work_dir / "out" / "checkpoint" / "commits")
    write_parts(range(1, NUM_PARTS))
    return build_job().catch_up()


def _split_table(table):
    if "file_name" in table.column_names:
        part_ids = (
            pc.dictionary_encode(table["file_name"].combine_chunks()).indices.to_numpy()
            % NUM_PARTS
        )
    else:
        part_ids = np.random.default_rng(0).integers(0, NUM_PARTS, len(table))
    return [table.filter(part_ids == part_id) for part_id in range(NUM_PARTS)]


def join_paths(base_dir, *names):
    return [str(Path(base_dir, name)) for name in names]


def test_current_passengers(spark, small_tables, tmp_path):
    def build_job():
        paths = join_paths(tmp_path, "csv_lines", "out")
        return passengers.current_passengers(spark, *paths, files_per_batch=1)

    actual_df = run_stream_with_restart(build_job, small_tables, tmp_path, "csv_lines")
    assert_matches_sql(actual_df, streams_sql.LATEST_RECORDS, small_tables)
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop(
        "batch"
    )
    assert_matches_sql(quarantine_df, ingest_sql.REJECTED_LINES, small_tables)


def test_late_text_file_does_not_overwrite_newer_record(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name in ("newer.csv", "labelled.csv", "older.csv"):
        exported_at, lines = awkward.RAW_FILES[name]
        (tmp_path / "raw" / name).write_text("\n".join(lines))
        os.utime(tmp_path / "raw" / name, (exported_at.timestamp(),) * 2)
        job = passengers.current_passengers(
            spark, *join_paths(tmp_path, "raw", "out"), text_files=True
        )
        actual_df = job.catch_up()
    sources = {
        row.passenger_id: (Path(row.file_name).name, row.line_no)
        for row in actual_df.collect()
    }
    assert (sources[1], sources[2], len(sources)) == (
        ("newer.csv", 2),
        ("labelled.csv", 4),
        4,
    )


def test_features_stay_frozen_across_restarts(spark, small_tables, tmp_path):
    train_paths = iter([passenger_paths(small_tables)[0], "the training table is gone"])

    def build_job():
        paths = join_paths(tmp_path, "passengers_test", "out")
        return passengers.arriving_features(
            spark, next(train_paths), *paths, files_per_batch=1
        )

    actual_df = run_stream_with_restart(
        build_job, small_tables, tmp_path, "passengers_test"
    )
    assert_matches_sql(actual_df, streams_sql.FROZEN_FEATURES, small_tables)


def test_ticket_parties(spark, small_tables, tmp_path):
    table_names = ("passengers_train", "passengers_test")

    def build_job():
        return passengers.ticket_parties(
            spark, *join_paths(tmp_path, *table_names, "out"), files_per_batch=1
        )

    actual_df = run_stream_with_restart(build_job, small_tables, tmp_path, *table_names)
    assert_matches_sql(actual_df, streams_sql.TICKET_GROUPS, small_tables)


@pytest.mark.parametrize(
    ("stream", "static_tables", "expected"),
    [
        (
            labels.family_rates,
            ["passengers_train", "passengers_test"],
            streams_sql.CURRENT_FAMILY_RATES,
        ),
        (labels.holdout_accuracy, ["submission_rows"], streams_sql.DAILY_ACCURACY),
    ],
    ids=["family rates", "holdout accuracy"],
)
def test_duplicate_and_late_labels_are_counted_once(
    spark, small_tables, tmp_path, stream, static_tables, expected
):
    def build_job():
        static_paths = [table_path(small_tables, name) for name in static_tables]
        return stream(
            spark,
            *static_paths,
            *join_paths(tmp_path, "holdout_labels", "out"),
            files_per_batch=1,
        )

    actual_df = run_stream_with_restart(
        build_job, small_tables, tmp_path, "holdout_labels"
    )
    assert_matches_sql(actual_df, expected, small_tables)
