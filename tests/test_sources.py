"""Tests for reading and writing files. All data is synthetic, and some is deliberately malformed."""

import gzip
from types import SimpleNamespace

import pytest

from muster.jobs.ingest import run_inferred_load
from muster.runtime import storage
from muster.runtime.frames import create_small_dataframe
from muster.runtime.parallel import run_concurrently
from muster.sources import keyed_table, raw_csv, tables
from muster.sources.keyed_table import KeyedTable
from muster.sources.raw_csv import LABELLED_HEADER, UNLABELLED_HEADER
from muster.sources.schemas import LABELLED_PASSENGERS, UNLABELLED_PASSENGERS
from muster.sources.tables import (
    MissingColumnsError,
    load_table,
    read_input,
    table_path,
)
from tests import awkward
from tests.support import settings


def read_part_file_lines(directory):
    return [
        part_file.read_text().splitlines()
        for part_file in sorted(directory.glob("part-*"))
    ]


def test_csv_input_handles_quotes_and_null_markers(spark, tmp_path):
    line = '7,3,"Hart, Mr. Al ""Bo"" \\ ",NA,NaN,1,0,A/5 21,7.25,,S'
    (tmp_path / "list.csv").write_text(f"{UNLABELLED_HEADER}\n{line}\n")
    expected = (
        7,
        3,
        'Hart, Mr. Al "Bo" \\ ',
        None,
        None,
        1,
        0,
        "A/5 21",
        7.25,
        None,
        "S",
    )
    for path in (tmp_path, tmp_path / "list.csv"):
        passengers_df = read_input(spark, str(path), UNLABELLED_PASSENGERS)
        assert passengers_df.schema == UNLABELLED_PASSENGERS
        assert passengers_df.collect() == [expected]


def test_multiline_option_reads_quoted_line_breaks(spark, tmp_path):
    line = '7,3,"Hart, Mr. Al\n""Bo""",male,1,1,0,21,7.25,"C1\nC2",S'
    (tmp_path / "list.csv").write_text(f"{UNLABELLED_HEADER}\n{line}\n")
    with settings(spark, {tables.MULTI_LINE_KEY: "true"}):
        [row] = read_input(spark, str(tmp_path), UNLABELLED_PASSENGERS).collect()
    assert (row.full_name, row.cabin) == ('Hart, Mr. Al\n"Bo"', "C1\nC2")


def test_schema_is_inferred_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,x,code,gap\n1,2.5,007,\ntoo,short\n-2,3,"a,b",NA\n'
    )
    (tmp_path / "b.csv").write_text("code\n007\n")
    load_result = run_inferred_load(spark, str(tmp_path), str(tmp_path / "out"))
    first_df, second_df = (
        load_result.records(f"file:{tmp_path}/{name}.csv") for name in "ab"
    )
    assert first_df.schema.simpleString() == (
        "struct<line_no:bigint,n:bigint,x:double,code:string,gap:string>"
    )
    assert sorted(first_df.collect()) == [
        (2, 1, 2.5, "007", None),
        (4, -2, 3.0, "a,b", None),
    ]
    assert second_df.collect() == [(2, 7)]


def test_read_input_raises_on_missing_column(spark, tmp_path, awkward_tables):
    (tmp_path / "error.csv").write_text("410: this file is gone")
    with pytest.raises(MissingColumnsError, match="PassengerId"):
        read_input(spark, str(tmp_path / "error.csv"), UNLABELLED_PASSENGERS)
    with pytest.raises(MissingColumnsError, match="survived"):
        read_input(
            spark, table_path(awkward_tables, "passengers_test"), LABELLED_PASSENGERS
        )


def test_invalid_lines_report_first_rejection_reason(spark, awkward_tables):
    validated_rows = raw_csv.validate_lines(
        load_table(spark, awkward_tables, "csv_lines")
    ).collect()
    reasons = {
        row.line_text: row.reason
        for row in validated_rows
        if row.file_name == "labelled.csv"
    }
    assert reasons == dict.fromkeys(awkward.GOOD_LINES) | awkward.BAD_LINES
    invalid_header_files = {
        row.file_name for row in validated_rows if row.reason == "header"
    }
    assert invalid_header_files == {
        "error.csv",
        "blank_first.csv",
        "other.csv",
        "headless.csv",
    }


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [
        LABELLED_HEADER,
        *(f"line {line_no}" if line_no % 50 else "" for line_no in range(2, 3_000)),
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\r\ntwo\r\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = sorted(raw_csv.read_lines(spark, str(tmp_path)).collect())
    assert [(row.line_no, row.line_text) for row in actual] == [
        *enumerate(lines, 1),
        (1, "one"),
        (2, "two"),
    ]


def test_keyed_table_keeps_latest_record_per_key_across_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], precedence=["time"])
    batches = [
        [("a", 5, "first"), ("b", 1, "first"), ("b", 2, "second")],
        [("a", 4, "late"), ("c", 1, None)],
        [],
        [("a", 5, "resent")],
        [("a", 1, "very late"), ("b", 3, None)],
    ]
    expected = {}
    for batch in batches:
        table.upsert(
            create_small_dataframe(spark, batch, "key STRING, time INT, value STRING")
        )
        for row in batch:
            if row[1] >= expected.get(row[0], row)[1]:
                expected[row[0]] = row
        assert sorted(table.read().collect()) == sorted(expected.values())


def test_small_batch_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    def list_bucket_versions():
        return sorted(path.parent.name for path in tmp_path.glob("version=*/_bucket=*"))

    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(
        spark.range(500).selectExpr("id", "0 AS value")
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for value in (1, 2, 3):
        table.upsert(spark.range(7, 8).selectExpr("id", f"{value} AS value"))
    assert list_bucket_versions() == [
        *["version=0"] * keyed_table.DEFAULT_NUM_BUCKETS,
        "version=2",
        "version=3",
    ]
    [previous_run_path] = table.superseded()
    assert "version=0" in previous_run_path

    actual_df = table.lookup(spark.range(7, 8))
    assert actual_df.collect() == [(7, 3)] and len(actual_df.inputFiles()) == 2
    assert sorted(table.read().collect()) == [
        (key, 3 * (key == 7)) for key in range(500)
    ]


def test_uncommitted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(2))
    table.upsert(spark.range(50))
    (tmp_path / "version=1" / keyed_table.MANIFEST_FILE).unlink()
    assert table.read().count() == 2
    table.upsert(spark.range(1, 4))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    storage.write_json(spark, str(tmp_path / "whole.json"), {"deck": "\N{SHIP}"})
    (tmp_path / "half.json").write_text('{"trees": [1, 2')
    assert storage.read_json(spark, str(tmp_path / "whole.json")) == {
        "deck": "\N{SHIP}"
    }
    assert storage.read_json(spark, str(tmp_path / "half.json")) is None
    assert storage.read_json(spark, str(tmp_path / "none.json")) is None


def test_interrupted_json_write_preserves_previous_file(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "model.json")
    original_write_bytes = storage.write_bytes
    storage.write_json(spark, path, [1])
    storage.write_json(spark, path, [1, 2])

    def write_partial_and_fail(spark, path, content):
        original_write_bytes(spark, path, content[:2])
        raise InterruptedError

    monkeypatch.setattr(storage, "write_bytes", write_partial_and_fail)
    with pytest.raises(InterruptedError):
        storage.write_json(spark, path, [3, 4])
    assert storage.read_json(spark, path) == [1, 2]


def test_scratch_scope_deletes_tables_unless_retained(spark):
    def count_scratch_tables():
        return len(
            storage.glob_paths(
                spark, f"{storage.get_shared_dir(spark)}/muster-scoped-*"
            )
        )

    with storage.scratch_scope():
        with storage.scratch_scope() as inner_scope:
            retained_df = inner_scope.keep(
                storage.materialize(spark.range(3), "scoped")
            )
            run_concurrently(
                spark, [lambda: storage.materialize(retained_df, "scoped")]
            )
            assert count_scratch_tables() == 2
        assert (count_scratch_tables(), retained_df.count()) == (1, 3)
    assert count_scratch_tables() == 0


def test_scratch_tables_are_written_to_configured_shared_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "test")
    assert all(
        storage.get_shared_dir(spark) in path for path in materialized_df.inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
