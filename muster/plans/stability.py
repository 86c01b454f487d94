"""Bootstrap the leaderboard to check whether submission rankings are robust to sampling noise."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.operators.folds import SEED
from muster.plans.submissions import BOARDS, SUBMISSION, distinct_labels, validate
from muster.runtime.frames import create_small_dataframe
from muster.runtime.shipping import ship_package
from muster.runtime.storage import materialize
from muster.sources.schemas import ID, LABEL

NUM_RESAMPLES = 4_000
PATTERNS_PER_GROUP = 1_024
RESAMPLE_SCHEMA = "board STRING, submission_id BIGINT, resample BIGINT, correct BIGINT"

# Sentinel ID for the observed sample, which is processed as an extra resample.
OBSERVED_SAMPLE_ID = -1


def compute_rank_stability(
    submissions_df: DataFrame,
    predictions_df: DataFrame,
    test_df: DataFrame,
    holdout_df: DataFrame,
) -> DataFrame:
    """Compute accuracy, a 95% bootstrap interval and win probability per submission and board.

    Only valid, submitted files are ranked. All are scored on the same resamples, and ties for
    first place split the win. Passengers are first aggregated by the set of submissions that
    predict them correctly. Resampling those counts is equivalent to resampling passengers, but
    the cost does not grow with the passenger count.
    """
    spark = predictions_df.sparkSession
    ship_package(spark)
    submitted_df = submissions_df.dropna(subset="submitted_at")
    submission_ids = sorted(
        row[0]
        for row in validate(submitted_df, predictions_df, test_df)
        .filter("is_valid")
        .collect()
    )
    patterns_df = materialize(
        _count_patterns(submission_ids, predictions_df, test_df, holdout_df), "patterns"
    )
    num_groups = max(math.ceil(patterns_df.count() / PATTERNS_PER_GROUP), 1)
    grouped = patterns_df.withColumn(
        "group", F.pmod(F.hash("right"), F.lit(num_groups))
    )
    grouped = grouped.groupBy("board", "group")
    group_sizes = defaultdict(partial(np.zeros, num_groups, np.int64))
    for board, group_id, num_passengers in grouped.sum("count").collect():
        group_sizes[board][group_id] = num_passengers

    partial_scores_df = grouped.applyInArrow(
        lambda patterns: _resample(submission_ids, group_sizes, patterns),
        RESAMPLE_SCHEMA,
    )
    scores_df = partial_scores_df.groupBy("board", "resample", SUBMISSION).agg(
        F.sum("correct").alias("correct")
    )
    window = Window.partitionBy("board", "resample")
    scores_df = scores_df.withColumn(
        "leads", F.col("correct") == F.max("correct").over(window)
    )
    scores_df = scores_df.withColumn(
        "win", F.col("leads").cast("int") / F.count_if("leads").over(window)
    )
    is_resample = F.col("resample") != OBSERVED_SAMPLE_ID
    summary_df = scores_df.groupBy(SUBMISSION, "board").agg(
        F.max(F.when(~is_resample, F.col("correct"))).alias("correct"),
        F.percentile(F.when(is_resample, F.col("correct")), [0.025, 0.975]).alias(
            "bounds"
        ),
        F.avg(F.when(is_resample, F.col("win"))).alias("win_chance"),
    )
    board_totals = [(board, int(group_sizes[board].sum())) for board in BOARDS]
    entries_df = submissions_df.select(
        SUBMISSION, F.explode(F.lit(list(BOARDS))).alias("board")
    )
    entries_df = entries_df.join(
        create_small_dataframe(spark, board_totals, "board STRING, passengers BIGINT"),
        "board",
    )
    return entries_df.join(summary_df, [SUBMISSION, "board"], "left").selectExpr(
        SUBMISSION,
        "board",
        "passengers",
        "correct / passengers AS accuracy",
        "bounds[0] / passengers AS accuracy_low",
        "bounds[1] / passengers AS accuracy_high",
        "win_chance",
    )


def _count_patterns(
    submission_ids: Sequence[int],
    predictions_df: DataFrame,
    test_df: DataFrame,
    holdout_df: DataFrame,
) -> DataFrame:
    """Count passengers by board and the exact set of submissions that predict them correctly."""
    labels_df = distinct_labels(holdout_df).join(test_df.select(ID), ID)
    valid_predictions_df = predictions_df.filter(F.col(SUBMISSION).isin(submission_ids))
    correct_submissions = F.sort_array(F.collect_list(SUBMISSION)).alias("right")
    per_passenger_df = (
        labels_df.join(valid_predictions_df, [ID, LABEL], "left")
        .groupBy(ID, LABEL, "board")
        .agg(correct_submissions)
    )
    return per_passenger_df.groupBy("board", "right").count()


def _resample(
    submission_ids: Sequence[int],
    group_sizes: Mapping[str, np.ndarray],
    patterns: pa.Table,
) -> pa.Table:
    """Count correct predictions per submission and resample for one group of patterns.

    A shared seed ensures that every group computes the same allocation of draws across groups.
    """
    board = patterns["board"][0].as_py()
    group_id = patterns["group"][0].as_py()
    columns = (patterns[name].to_pylist() for name in ("right", "count"))
    correct_id_lists, counts = zip(*sorted(zip(*columns)))
    is_correct = np.array(
        [np.isin(submission_ids, ids) for ids in correct_id_lists], float
    )

    num_passengers = group_sizes[board].sum()
    shared_rng = np.random.default_rng(SEED)
    sample_sizes = shared_rng.multinomial(
        num_passengers, group_sizes[board] / num_passengers, NUM_RESAMPLES
    )[:, group_id]
    group_rng = np.random.default_rng([SEED, 1 + group_id])
    resampled_counts = group_rng.multinomial(
        sample_sizes, np.divide(counts, sum(counts))
    )
    correct_counts = (np.vstack([counts, resampled_counts]) @ is_correct).astype(
        np.int64
    )
    return pa.table(
        {
            "board": pa.repeat(board, correct_counts.size),
            "submission_id": np.tile(
                np.array(submission_ids, np.int64), NUM_RESAMPLES + 1
            ),
            "resample": np.arange(OBSERVED_SAMPLE_ID, NUM_RESAMPLES).repeat(
                len(submission_ids)
            ),
            "correct": correct_counts.ravel(),
        }
    )
