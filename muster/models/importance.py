"""Permutation importance (Breiman 2001): the drop in accuracy when a feature is permuted."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.models.base import FEATURES_COL, Classifier, TrainingSet
from muster.models.validation import FoldScores, cross_validate
from muster.operators.folds import SEED
from muster.operators.running import with_running_totals
from muster.runtime.frames import union_all
from muster.runtime.storage import materialize, scratch_scope


def compute_permutation_importance(
    training: TrainingSet,
    classifier: Classifier,
    feature_groups: Mapping[str, Collection[int]],
    seed: int = SEED,
) -> tuple[FoldScores, dict[str, list[float]]]:
    """Return baseline scores and the per-fold accuracy drop for each named group of feature indices.

    Features in a group are permuted together across the whole held-out fold. Models are not refitted.
    """
    scores = cross_validate(training, classifier)
    baseline = {score.fold: score for score in scores.folds}
    variants = F.array(
        *(
            _permute_feature_group(name, indices)
            for name, indices in feature_groups.items()
        )
    )
    with scratch_scope():
        paired_df = materialize(
            _with_permuted_features(training, seed), "donors", partition_by="fold"
        )
        permuted_df = paired_df.select("fold", training.label, F.inline(variants))
        scored_df = union_all(
            model.transform(permuted_df.filter(F.col("fold") == fold))
            for fold, model in enumerate(
                training.models(classifier, training.each_fold)
            )
        )
        is_correct = F.col("predicted") == F.col(training.label)
        correct_counts = (
            scored_df.groupBy("group", "fold").agg(F.count_if(is_correct)).collect()
        )
    accuracy_drops = defaultdict(list)
    for name, fold, correct in sorted(correct_counts):
        accuracy_drops[name].append(
            (baseline[fold].correct - correct) / baseline[fold].rows
        )
    return scores, {name: accuracy_drops[name] for name in feature_groups}


def _with_permuted_features(training: TrainingSet, seed: int) -> DataFrame:
    """Attach permuted features by joining two random orderings of each fold on rank."""

    def rank_randomly(salt: int) -> DataFrame:
        sort_key = F.xxhash64(F.lit(seed), F.lit(salt), *training.keys)
        hashed_df = training.rows.withColumn("lot", sort_key)
        return with_running_totals(
            hashed_df, ["fold"], ["lot", *training.keys], rank=F.lit(1)
        )

    permuted_df = rank_randomly(1).select(
        "fold", "rank", F.col(FEATURES_COL).alias("donated")
    )
    return rank_randomly(0).join(permuted_df, ["fold", "rank"])


def _permute_feature_group(name: str, feature_indices: Collection[int]) -> Column:
    def select_value(original: Column, index: Column) -> Column:
        return F.when(
            index.isin(list(feature_indices)), F.col("donated")[index]
        ).otherwise(original)

    return F.struct(
        F.lit(name).alias("group"),
        F.transform(FEATURES_COL, select_value).alias(FEATURES_COL),
    )
