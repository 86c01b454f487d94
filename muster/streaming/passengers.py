"""Streaming jobs over passenger data: latest records, features, predictions and ticket groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.jobs.saved_model import SurvivalModel
from muster.operators.population import union_train_test, with_train_flag
from muster.plans.features import BASIC, FeatureEncoder
from muster.runtime.frames import cached
from muster.runtime.storage import read_json, create_scratch_dir, write_json
from muster.sources import raw_csv
from muster.sources.keyed_table import KeyedTable
from muster.sources.schemas import (
    CSV_LINES,
    ID,
    LABELLED_PASSENGERS,
    UNLABELLED_PASSENGERS,
)
from muster.sources.tables import read_input
from muster.streaming.arrivals import (
    StreamJob,
    build_append_job,
    read_parquet_stream,
    read_text_stream,
    build_update_writer,
)


def current_passengers(
    spark: SparkSession,
    raw_path: str,
    output: str,
    text_files: bool = False,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Upsert each passenger's latest record from raw CSV files and quarantine invalid lines.

    Each file must arrive complete, as a Parquet table of lines or, with ``text_files``, as plain
    text. Records are ordered by export time, so a late file never overwrites newer data.
    """
    table = KeyedTable(
        spark, f"{output}/table", [ID], ["exported_at", *raw_csv.LINE_KEY]
    )
    columns = [*LABELLED_PASSENGERS.names, *raw_csv.LINE_KEY, "exported_at"]
    scratch_dir = create_scratch_dir(spark, "lines")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            raw_csv.number_lines(batch_df, scratch_dir) if text_files else batch_df
        )
        with cached(raw_csv.validate_lines(lines_df)) as validated_df:
            quarantine_path = f"{output}/quarantine/batch={batch_id}"
            raw_csv.rejected(validated_df).write.parquet(
                quarantine_path, mode="overwrite"
            )
            table.upsert(raw_csv.get_accepted_records(validated_df).select(*columns))

    if text_files:
        stream_df = read_text_stream(spark, raw_path, files_per_batch)
    else:
        stream_df = read_parquet_stream(spark, raw_path, CSV_LINES, files_per_batch)
    return StreamJob(build_update_writer(stream_df, output, write_batch), table.read)


def arriving_features(
    spark: SparkSession,
    train_path: str,
    arrivals_path: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Encode the basic features of incoming passengers and append them to a table.

    Medians and category levels are fitted on the training set on the first run, then reused.
    """
    encoder_path = f"{output}/features.json"
    encoder_state = read_json(spark, encoder_path)
    if encoder_state is None:
        train_df = with_train_flag(
            read_input(spark, train_path, LABELLED_PASSENGERS), is_train=True
        )
        encoder_state = FeatureEncoder.fit(BASIC, train_df).to_document()
        write_json(spark, encoder_path, encoder_state, indent=2)
    stream_df = read_parquet_stream(
        spark, arrivals_path, UNLABELLED_PASSENGERS, files_per_batch
    )
    return build_append_job(
        FeatureEncoder.from_document(encoder_state).encode(stream_df, [ID]), output
    )


def arriving_predictions(
    spark: SparkSession,
    model_dir: str,
    arrivals_path: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Score incoming passengers with a saved model and append the predictions to a table."""
    stream_df = read_parquet_stream(
        spark, arrivals_path, UNLABELLED_PASSENGERS, files_per_batch
    )
    return build_append_job(
        SurvivalModel.load(spark, model_dir).score(stream_df), output
    )


def ticket_parties(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Maintain a running passenger count per ticket across the train and test streams.

    There is no watermark, because passengers sharing a ticket can arrive arbitrarily far apart.
    """
    passengers_df = union_train_test(
        read_parquet_stream(spark, train_path, LABELLED_PASSENGERS, files_per_batch),
        read_parquet_stream(spark, test_path, UNLABELLED_PASSENGERS, files_per_batch),
    )
    ticket_counts_df = (
        passengers_df.dropna(subset="ticket")
        .groupBy("ticket")
        .agg(
            F.count("*").alias("ticket_group"),
            F.count_if("is_train").alias("train_members"),
        )
    )
    table = KeyedTable(spark, f"{output}/table", ["ticket"])
    return StreamJob(
        build_update_writer(
            ticket_counts_df, output, lambda batch_df, _: table.upsert(batch_df)
        ),
        table.read,
    )
