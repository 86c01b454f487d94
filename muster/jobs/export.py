"""Export stored predictions as cleaned prediction files."""

from pyspark.sql import DataFrame, SparkSession

from muster.plans.submissions import usable_predictions
from muster.sources.prediction_files import read_submissions, write_submissions
from muster.sources.schemas import LABEL, SUBMISSION_ROWS
from muster.sources.tables import read_input


def run_export(
    spark: SparkSession,
    submission_rows_path: str,
    output: str,
    single_file: bool = False,
) -> DataFrame:
    """Write each submission's valid predictions to CSV, then read back and return the rows."""
    valid_df = usable_predictions(
        read_input(spark, submission_rows_path, SUBMISSION_ROWS)
    )
    submissions_dir = f"{output}/submissions"
    write_submissions(
        valid_df.withColumnRenamed("predicted", LABEL), submissions_dir, single_file
    )
    return read_submissions(spark, submissions_dir)
