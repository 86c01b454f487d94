"""Distributed binary classifiers with cross-validation, grid search and voting ensembles.

Training rows stay partitioned. Every learner aggregates per-partition sums whose size is independent
of the row count, and the fits for all folds and grid points share each pass over the data.
"""
