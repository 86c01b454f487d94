"""Queries for the family rule's coverage, predictions and effect on accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.jobs.family_rule import FAMILY_RULE_MODEL, compare_fold_schemes
from muster.models.validation import predict_out_of_fold
from muster.plans import family
from muster.plans.family import FAMILY
from muster.plans.features import GROUPED
from muster.plans.passengers import POPULATION_KEY
from muster.plans.submissions import SUBMISSION, distinct_labels, usable_predictions
from muster.queries.inputs import population, build_training_folds
from muster.sources.schemas import ID, LABEL
from muster.sources.tables import load_table


def rule_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the women and children eligible for the family rule."""
    eligible_df = family.women_and_children(population(spark, data_dir))
    return eligible_df.select(*POPULATION_KEY, FAMILY, "age", "is_female", "is_child")


def family_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's survival rate among its labelled women and children."""
    labelled_df = family.women_and_children(population(spark, data_dir)).filter(
        "is_train"
    )
    rates_df = family.with_rate_and_verdict(family.family_counts(labelled_df))
    return rates_df.withColumn("has_peers", F.col("members") > 1)


def leave_one_out_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out survival rate for each labelled woman or child with relatives."""
    verdicts_df = family.leave_one_out_verdicts(_load_family_members(spark, data_dir))
    return verdicts_df.filter("peers > 0").select(
        ID, FAMILY, "peers", "peer_rate", "verdict"
    )


def leave_one_out_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions before and after applying the rule.

    Neither prediction uses the passenger's own label.
    """
    return _correct_out_of_fold_predictions(spark, data_dir).select(
        ID,
        LABEL,
        "fold",
        F.col("base").alias("model_survived"),
        F.col("verdict").alias("rule_survived"),
        F.col("final").alias("predicted"),
    )


def family_rule_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the leave-one-out rule's effect on pooled out-of-fold accuracy."""
    return family.rule_effect(_correct_out_of_fold_predictions(spark, data_dir)).drop(
        "scored"
    )


def family_rule_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule per fold using only other folds' labels, matching its use on test rows."""
    with build_training_folds(spark, data_dir, GROUPED) as training_set:
        predictions_df = predict_out_of_fold(training_set, FAMILY_RULE_MODEL)
    verdicts_df = family.other_folds_verdicts(
        _load_family_members(spark, data_dir), training_set.rows
    )
    corrected_df = family.apply_verdicts(predictions_df, verdicts_df)
    return family.rule_effect(corrected_df, "fold").drop(
        "rule_correct", "scored", "uplift"
    )


def family_grouped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and rule scores on stratified folds and on folds grouped by family."""
    return compare_fold_schemes(population(spark, data_dir))


def family_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override stored test predictions using the training labels of each passenger's family."""
    return _correct_submissions(spark, data_dir).select(
        SUBMISSION,
        ID,
        "base",
        F.col("verdict").isNotNull().alias("matched"),
        F.col("final").alias(LABEL),
        "changed",
    )


def family_override_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule's override counts and holdout accuracy uplift for each submission."""
    labels_df = distinct_labels(load_table(spark, data_dir, "holdout_labels"))
    labelled_df = _correct_submissions(spark, data_dir).join(labels_df, ID, "left")
    return family.rule_effect(labelled_df, SUBMISSION).select(
        SUBMISSION,
        F.col("passengers").alias("predictions"),
        F.col("covered").alias("matched"),
        "changed",
        "scored",
        F.col("model_accuracy").alias("accuracy_before"),
        F.col("final_accuracy").alias("accuracy_after"),
        "uplift",
    )


def family_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leave-one-out rule's coverage and accuracy across three family keys."""
    return family.compare_definitions(
        family.women_and_children(population(spark, data_dir))
    )


def family_rule_by_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leave-one-out rule accuracy by number of relatives and whether their labels agree."""
    return family.accuracy_by_evidence(
        family.women_and_children(population(spark, data_dir))
    )


def _load_family_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return family.family_members(population(spark, data_dir))


def _correct_out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    with build_training_folds(spark, data_dir, GROUPED) as training_set:
        predictions_df = predict_out_of_fold(training_set, FAMILY_RULE_MODEL)
    verdicts_df = family.leave_one_out_verdicts(_load_family_members(spark, data_dir))
    return family.apply_verdicts(predictions_df, verdicts_df)


def _correct_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_df = usable_predictions(load_table(spark, data_dir, "submission_rows"))
    matched_df = usable_df.join(
        load_table(spark, data_dir, "passengers_test").select(ID), ID
    )
    return family.apply_verdicts(
        matched_df, family.unlabelled_verdicts(_load_family_members(spark, data_dir))
    )
