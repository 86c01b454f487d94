"""Audit the inputs before training: data quality checks, null counts, titles and category levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from muster.functions.text import extract_title
from muster.functions.values import is_true, map_values
from muster.operators.encoding import unpivot_levels
from muster.plans.features import GROUPED
from muster.plans.passengers import (
    AGE_RANGES,
    BIN_LEVELS,
    FAMILY_RANGES,
    POPULATION_KEY,
    family_size,
    median_ages,
)
from muster.runtime.frames import create_small_dataframe
from muster.sources.schemas import ID, LABEL, UNLABELLED_PASSENGERS

KNOWN_SEXES = ("male", "female")
KNOWN_PORTS = ("C", "Q", "S")


def find_input_problems(population: DataFrame) -> DataFrame:
    """Find values that the feature jobs do not expect, one row per passenger and ``problem``."""
    age = F.col("age")
    checks = {
        "no_title": ~is_true(extract_title(F.col("full_name")) != ""),
        "unknown_sex": ~is_true(F.col("sex").isin(*KNOWN_SEXES)),
        "age_out_of_range": (age <= AGE_RANGES.bounds[0])
        | (age > AGE_RANGES.bounds[-1]),
        "family_too_large": family_size() > FAMILY_RANGES.bounds[-1],
        "no_ticket": F.col("ticket").isNull(),
        "unknown_port": ~F.col("embarked").isin(*KNOWN_PORTS),
    }
    failed_checks = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    problems = population.select(
        *POPULATION_KEY, F.explode(failed_checks).alias("problem")
    )
    return problems.dropna(subset="problem")


def profile_columns(population: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and numeric range per split and raw column."""
    fields = [field for field in UNLABELLED_PASSENGERS if field.name != ID]
    value_counts = (
        population.select(
            "is_train", F.inline(F.array(*map(_build_profile_struct, fields)))
        )
        .groupBy("is_train", "column_name", "text", "number")
        .count()
    )
    zero_counts = create_small_dataframe(
        population.sparkSession,
        [(is_train, field.name, 0) for is_train in (True, False) for field in fields],
        "is_train BOOLEAN, column_name STRING, count BIGINT",
    )
    has_value = F.col("text").isNotNull() | F.col("number").isNotNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("is_train", "column_name")
        .agg(
            F.sum("count").alias("passengers"),
            F.sum(F.when(~has_value, F.col("count"))).alias("missing"),
            F.count_if(has_value).alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def count_titles(enriched: DataFrame) -> DataFrame:
    """Return the normalized title, train and test row counts and survival rate per raw title."""
    return (
        enriched.fillna({"raw_title": ""})
        .groupBy("raw_title", "title")
        .agg(*_train_test_count_columns(), F.avg(LABEL).alias("survival_rate"))
    )


def compute_age_medians(enriched: DataFrame) -> DataFrame:
    """Return the passenger count, non-null age count and exact median age per normalized title."""
    counts = enriched.groupBy("title").agg(
        F.count("*").alias("passengers"), F.count("age").alias("known_ages")
    )
    median = map_values(F.col("title"), median_ages(enriched)).cast("double")
    return counts.withColumn("median_age", median)


def count_levels(binned: DataFrame) -> DataFrame:
    """Return the position, indicator name and train and test row counts of each category level."""
    observed = unpivot_levels(
        binned, [*GROUPED.categorical, *BIN_LEVELS], keep=["is_train"]
    )
    declared = create_small_dataframe(
        binned.sparkSession,
        [
            (name, *entry)
            for name, levels in BIN_LEVELS.items()
            for entry in enumerate(levels)
        ],
        "feature STRING, declared_no INT, level STRING",
    )
    window = Window.partitionBy("feature").orderBy("declared_no", "level")
    return (
        observed.unionByName(declared, allowMissingColumns=True)
        .groupBy("feature", "level")
        .agg(*_train_test_count_columns(), F.max("declared_no").alias("declared_no"))
        .withColumn("level_no", F.row_number().over(window))
        .select(
            "feature",
            "level",
            "level_no",
            F.when(F.col("level_no") > 1, F.concat_ws("_", "feature", "level")).alias(
                "indicator"
            ),
            "train_rows",
            "test_rows",
        )
    )


def _train_test_count_columns() -> list[Column]:
    is_train = F.col("is_train")
    return [
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
    ]


def _build_profile_struct(field: StructField) -> Column:
    value, null = F.col(field.name), F.lit(None)
    text, number = (value, null) if field.dataType == StringType() else (null, value)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
