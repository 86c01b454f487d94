import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm import corpus
from tests.support import get_physical_plan


@pytest.fixture
def odd_docs(spark):
    return corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return corpus.make_documents_df(spark, [])


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate table written during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
