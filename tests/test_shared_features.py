"""Test that computations shared by several parts of a job run only once."""

from unittest.mock import patch
from muster.plans import features, passengers
from muster.queries import inputs


def test_feature_sets_share_scans_and_match_standalone_results(spark, awkward_tables):
    feature_sets = list(features.FEATURE_SETS.values())
    with (
        patch.object(
            features, "exact_medians", wraps=features.exact_medians
        ) as medians_spy,
        patch.object(
            features, "with_ticket_parties", wraps=features.with_ticket_parties
        ) as join_spy,
        patch.object(
            inputs, "with_stratified_folds", wraps=inputs.with_stratified_folds
        ) as folds_spy,
    ):
        shared_folds = inputs.build_shared_training_folds(
            spark, awkward_tables, feature_sets
        )
    assert medians_spy.call_count == join_spy.call_count == folds_spy.call_count == 1
    for feature_set, training_folds in zip(feature_sets, shared_folds, strict=True):
        standalone_folds = inputs.build_training_folds(
            spark, awkward_tables, feature_set
        )
        actual, expected = (
            sorted(map(repr, folds.rows.collect()))
            for folds in (training_folds, standalone_folds)
        )
        assert actual == expected
