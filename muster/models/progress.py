"""Checkpoint trees during a long boosting run, so that an interrupted run can resume."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from muster.models.trees import Tree
from muster.runtime.storage import read_json, write_json

SAVE_INTERVAL = 25


class TreeCheckpointStore:
    """Stores trees in chunks on shared storage; each chunk covers the same iterations of every run.

    Chunks are written to a subfolder named after a hash of ``identity``, so that checkpoints from
    other data or settings are never loaded by mistake. Checkpointing is disabled without a folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        identity: object,
        lengths: Sequence[int],
    ) -> None:
        self._spark = spark
        fingerprint = hashlib.sha256(repr(identity).encode()).hexdigest()[:16]
        self._folder = folder and f"{folder}/{fingerprint}"
        self._lengths = lengths
        self._saved = 0

    def load(self, num_runs: int) -> list[list[Tree]]:
        """Load the checkpointed trees for each run."""
        trees = [[] for _ in range(num_runs)]
        while self._folder and (chunk := read_json(self._spark, self._next_chunk())):
            for run_trees, documents in zip(trees, chunk, strict=True):
                run_trees.extend(map(Tree.from_document, documents))
            self._saved = max(map(len, trees))
        return trees

    def save_if_due(self, trees: Sequence[Sequence[Tree]]) -> None:
        active_lengths = (
            len(run) for run, target in zip(trees, self._lengths) if len(run) < target
        )
        num_completed = min(active_lengths, default=max(self._lengths))
        if self._folder and num_completed >= min(
            self._saved + SAVE_INTERVAL, max(self._lengths)
        ):
            chunk = [
                [tree.to_document() for tree in run[self._saved : num_completed]]
                for run in trees
            ]
            write_json(self._spark, self._next_chunk(), chunk)
            self._saved = num_completed

    def _next_chunk(self) -> str:
        return f"{self._folder}/trees-from-{self._saved:05d}.json"
