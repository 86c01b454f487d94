"""Compare every SQL-expressible query with its DuckDB reference on real and edge-case tables."""

import numpy as np
import pytest

from muster.queries import (
    family,
    family_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    passengers,
    passengers_sql,
    streams,
    streams_sql,
    submissions,
    submissions_sql,
)
from tests import awkward
from tests.support import assert_matches_sql, disable_partition_coalescing, write_tables

REFERENCE_SQL = {
    passengers.stack_population: passengers_sql.COMBINED_POPULATION,
    passengers.input_validation: passengers_sql.INPUT_PROBLEMS,
    passengers.column_profile: passengers_sql.COLUMN_PROFILE,
    passengers.name_parts: passengers_sql.NAME_PARTS,
    passengers.title_frequencies: passengers_sql.TITLE_FREQUENCIES,
    passengers.family_keys: passengers_sql.FAMILY_KEYS,
    passengers.passenger_flags: passengers_sql.PASSENGER_FLAGS,
    passengers.age_and_family_bins: passengers_sql.AGE_AND_FAMILY_BINS,
    passengers.fare_imputation: passengers_sql.IMPUTED_FARES,
    passengers.age_medians_by_title: passengers_sql.AGE_MEDIANS_BY_TITLE,
    passengers.age_imputation: passengers_sql.IMPUTED_AGES,
    passengers.impute_from_training: passengers_sql.IMPUTED_FROM_TRAINING,
    passengers.ticket_party_fares: passengers_sql.TICKET_GROUP_FARES,
    passengers.category_levels: passengers_sql.CATEGORY_LEVELS,
    features.features_basic: features_sql.BASIC_FEATURES,
    features.features_grouped: features_sql.GROUPED_FEATURES,
    features.features_binned: features_sql.BINNED_FEATURES,
    features.scaler_statistics: features_sql.SCALER_STATISTICS,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    features.feature_refresh: features_sql.REFRESHED_FEATURES,
    features.feature_drift: features_sql.DISTRIBUTION_DISTANCES,
    ingest.csv_inferred_load: ingest_sql.INFERRED_VALUES,
    ingest.csv_ingest: ingest_sql.ACCEPTED_LINES,
    ingest.csv_quarantine: ingest_sql.REJECTED_LINES,
    ingest.csv_schema_inference: ingest_sql.INFERRED_COLUMN_TYPES,
    submissions.submission_validation: submissions_sql.SUBMISSION_VALIDATION,
    submissions.submission_export: submissions_sql.USABLE_PREDICTIONS,
    submissions.prediction_summary: submissions_sql.PREDICTION_SUMMARY,
    submissions.holdout_ranking: submissions_sql.HOLDOUT_RANKING,
    submissions.holdout_errors_by_segment: submissions_sql.ERRORS_BY_SEGMENT,
    submissions.submission_agreement: submissions_sql.PAIRWISE_AGREEMENT,
    submissions.submission_consensus: submissions_sql.CONSENSUS,
    submissions.merge_released_labels: submissions_sql.MERGED_LABELLED_TABLE,
    family.rule_eligibility: family_sql.WOMEN_AND_CHILDREN,
    family.family_survival_rates: family_sql.FAMILY_SURVIVAL_RATES,
    family.leave_one_out_rates: family_sql.LEAVE_ONE_OUT_RATES,
    family.family_override: family_sql.CORRECTED_PREDICTIONS,
    family.family_override_effect: family_sql.CORRECTION_EFFECT,
    family.family_key_comparison: family_sql.FAMILY_DEFINITION_COMPARISON,
    family.family_rule_by_evidence: family_sql.ACCURACY_BY_PEER_COUNT,
    streams.stream_csv_upsert: streams_sql.LATEST_RECORDS,
    streams.stream_features: streams_sql.FROZEN_FEATURES,
    streams.stream_ticket_parties: streams_sql.TICKET_GROUPS,
    streams.stream_family_rates: streams_sql.CURRENT_FAMILY_RATES,
    streams.stream_holdout_accuracy: streams_sql.DAILY_ACCURACY,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_supplied_tables(spark, small_tables, query):
    assert_matches_sql(query(spark, small_tables), REFERENCE_SQL[query], small_tables)


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(spark, awkward_tables, query):
    assert_matches_sql(
        query(spark, awkward_tables), REFERENCE_SQL[query], awkward_tables
    )


def test_agreement_among_many_sparse_submissions(spark, tmp_path):
    rows = (
        np.random.default_rng(12)
        .integers([-5, 0, 0], [55, 400, 2], (3_000, 3))
        .tolist()
    )
    data_dir = write_tables(tmp_path, awkward.TABLES | {"submission_rows": rows})
    with disable_partition_coalescing(spark):
        actual_df = submissions.submission_agreement(spark, data_dir)
        assert_matches_sql(actual_df, submissions_sql.PAIRWISE_AGREEMENT, data_dir)


def test_features_with_thousands_of_levels(spark, tmp_path):
    base_row = awkward.TABLES["passengers_train"][0]
    train_rows = [(1_000 + i, *base_row[1:-1], f'port "{i}"') for i in range(3_000)]
    data_dir = write_tables(tmp_path, awkward.TABLES | {"passengers_train": train_rows})
    features_df = features.features_basic(spark, data_dir).filter("is_train")
    actual_df = features_df.selectExpr(
        "array_position(indicators, 1)", "size(array_remove(indicators, 1))"
    )
    assert sorted(actual_df.collect()) == [
        (0, 2_999),
        *((position, 2_998) for position in range(1, 3_000)),
    ]


def test_drift_without_test_passengers(spark, tmp_path):
    data_dir = write_tables(tmp_path, awkward.TABLES | {"passengers_test": []})
    actual_df = features.feature_drift(spark, data_dir)
    assert_matches_sql(actual_df, features_sql.DISTRIBUTION_DISTANCES, data_dir)
