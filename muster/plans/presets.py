"""Model sets, parameter grids and ensembles for the passenger jobs. Unset values use defaults."""

from muster.models.boosting import (
    Booster,
    DepthwiseBoosting,
    GradientBoosting,
    LeafwiseBoosting,
)
from muster.models.extra_trees import ExtraTrees
from muster.models.forests import RandomForest
from muster.models.kernel import CalibratedSvm, KernelSvm
from muster.models.linear import LogisticRegression
from muster.models.neighbours import NearestNeighbours
from muster.models.tuning import Grid
from muster.models.voting import SoftVote

MIXED_MODELS = {
    "logistic_regression": LogisticRegression(),
    "kernel_svm": KernelSvm(),
    "knn_classify": NearestNeighbours(),
    "random_forest": RandomForest(),
    "extra_trees": ExtraTrees(),
    "gradient_boosting": GradientBoosting(),
}
TREE_MODELS = {
    "gradient_boosting": GradientBoosting(),
    "random_forest": RandomForest(),
    "depthwise_boosting": DepthwiseBoosting(
        trees=100, max_depth=6, learning_rate=0.3, row_share=1.0
    ),
    "leafwise_boosting": LeafwiseBoosting(),
}

GRADIENT_GRID = Grid(
    GradientBoosting(),
    {
        "learning_rate": (0.03, 0.05, 0.1),
        "max_depth": (2, 3),
        "trees": (150, 250),
        "row_share": (0.8, 0.9),
    },
)
DEPTHWISE_GRID = Grid(
    DepthwiseBoosting(),
    {
        "feature_share": (0.8, 1.0),
        "learning_rate": (0.02, 0.05),
        "max_depth": (2, 3, 4),
        "trees": (200, 400),
        "row_share": (0.8, 1.0),
    },
)
LEAFWISE_GRID = Grid(
    LeafwiseBoosting(),
    {
        "feature_share": (0.8, 1.0),
        "learning_rate": (0.02, 0.05),
        "trees": (200, 400),
        "max_leaves": (7, 15, 31),
        "row_share": (0.8, 1.0),
    },
)


def build_mixed_ensemble(gradient_model: Booster) -> SoftVote:
    return SoftVote.of(
        gradient=gradient_model,
        forest=RandomForest(),
        svm=CalibratedSvm(),
        logistic=LogisticRegression(),
    )


def build_tree_ensemble(depthwise_model: Booster, leafwise_model: Booster) -> SoftVote:
    return SoftVote.of(
        depthwise=depthwise_model,
        leafwise=leafwise_model,
        gradient=GradientBoosting(),
        forest=RandomForest(),
    )
