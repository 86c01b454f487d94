"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = "passenger_id"
LABEL = "survived"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LABELLED_PASSENGERS = _build_schema(
    passenger_id=LongType(),
    survived=IntegerType(),
    pclass=IntegerType(),
    full_name=StringType(),
    sex=StringType(),
    age=DoubleType(),
    sibsp=IntegerType(),
    parch=IntegerType(),
    ticket=StringType(),
    fare=DoubleType(),
    cabin=StringType(),
    embarked=StringType(),
)
UNLABELLED_PASSENGERS = StructType(
    [field for field in LABELLED_PASSENGERS if field.name != LABEL]
)
HOLDOUT_LABELS = _build_schema(
    passenger_id=LongType(),
    survived=IntegerType(),
    board=StringType(),
    released_at=TimestampType(),
)
CSV_LINES = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    exported_at=TimestampType(),
    line_text=StringType(),
)
SUBMISSIONS = _build_schema(
    submission_id=LongType(),
    file_name=StringType(),
    remark=StringType(),
    claimed_cv=DoubleType(),
    submitted_at=TimestampType(),
)
SUBMISSION_ROWS = _build_schema(
    submission_id=LongType(), passenger_id=LongType(), survived=IntegerType()
)

TABLES = {
    "passengers_train": LABELLED_PASSENGERS,
    "passengers_test": UNLABELLED_PASSENGERS,
    "holdout_labels": HOLDOUT_LABELS,
    "csv_lines": CSV_LINES,
    "submissions": SUBMISSIONS,
    "submission_rows": SUBMISSION_ROWS,
}

# Maps each passenger column to its CSV header name, in file order.
CSV_HEADER_NAMES = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}
