"""Queries for passenger parsing, imputation and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators.folds import with_stratified_folds
from muster.plans import audit
from muster.plans.passengers import (
    POPULATION_KEY,
    MedianImputer,
    with_derived_columns,
    estimate_medians,
    impute_ages,
    impute_fares,
    with_bins,
    with_ticket_parties,
)
from muster.queries.inputs import population
from muster.sources.schemas import ID, LABEL
from muster.sources.tables import load_table


def stack_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test passengers, with ``is_train`` identifying the source."""
    return population(spark, data_dir)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate passengers against feature job assumptions, returning one row per violation."""
    return audit.find_input_problems(population(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct values and range of each raw column per table."""
    return audit.profile_columns(population(spark, data_dir))


def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's surname, raw title and title class."""
    return _load_enriched_passengers(spark, data_dir).select(
        *POPULATION_KEY, "surname", "raw_title", "title"
    )


def title_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, title class and survival rate of each raw title."""
    return audit.count_titles(_load_enriched_passengers(spark, data_dir))


def family_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed ticket fields and the key that groups relatives with nearby ticket numbers."""
    columns = ["ticket_prefix", "ticket_stem", "family_key"]
    return _load_enriched_passengers(spark, data_dir).select(*POPULATION_KEY, *columns)


def passenger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's row-level features."""
    columns = ["is_male", "family_size", "is_alone", "has_cabin", "deck", "embarked"]
    return _load_enriched_passengers(spark, data_dir).select(*POPULATION_KEY, *columns)


def age_and_family_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return family size and imputed age with their bin labels."""
    binned_df = with_bins(impute_ages(_load_enriched_passengers(spark, data_dir)))
    return binned_df.select(
        *POPULATION_KEY, "age", "age_bin", "family_size", "family_bin"
    )


def fare_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the exact median fare."""
    flagged_df = population(spark, data_dir).withColumn("was_missing", F.isnull("fare"))
    return impute_fares(flagged_df).select(*POPULATION_KEY, "fare", "was_missing")


def age_medians_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median age of each title class."""
    return audit.compute_age_medians(_load_enriched_passengers(spark, data_dir))


def age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median age of the passenger's title class."""
    flagged_df = _load_enriched_passengers(spark, data_dir).withColumn(
        "was_missing", F.isnull("age")
    )
    return impute_ages(flagged_df).select(
        *POPULATION_KEY, "title", "age", "was_missing"
    )


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test values using medians fitted on the training set only."""
    imputer = MedianImputer.fit(
        with_derived_columns(load_table(spark, data_dir, "passengers_train"))
    )
    imputed_df = imputer.apply(
        with_derived_columns(load_table(spark, data_dir, "passengers_test"))
    )
    return imputed_df.select(ID, "title", "age", "fare", "embarked")


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the medians for age and fare imputation in a single pass."""
    return estimate_medians(_load_enriched_passengers(spark, data_dir))


def ticket_party_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's ticket group size and fare per person."""
    ticket_groups_df = with_ticket_parties(impute_fares(population(spark, data_dir)))
    return ticket_groups_df.select(*POPULATION_KEY, "ticket_group", "fare_per")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's levels, one-hot indicators and row counts per table."""
    return audit.count_levels(
        with_bins(impute_ages(_load_enriched_passengers(spark, data_dir)))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training passenger's fold assignment, as used by all validation jobs."""
    labels_df = load_table(spark, data_dir, "passengers_train").select(ID, LABEL)
    return with_stratified_folds(labels_df, [ID], LABEL)


def _load_enriched_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_columns(population(spark, data_dir))
