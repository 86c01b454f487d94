"""Reference DuckDB SQL for each stream's output table after all input is processed."""

from muster.queries.family_sql import ELIGIBLE_CTES
from muster.queries.features_sql import BASIC_COLUMNS, BASIC_INDICATORS
from muster.queries.ingest_sql import VALIDATION_CTES
from muster.queries.passengers_sql import IMPUTED_FROM_TRAINING_CTES, PASSENGER_CTES
from muster.queries.submissions_sql import USABLE_PREDICTION_CTES

LATEST_RECORDS = f"""{VALIDATION_CTES}
SELECT * EXCLUDE (file_name, line_no, exported_at, line_text, reason),
    file_name, line_no, exported_at
FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY exported_at DESC, file_name DESC, line_no DESC
) = 1
"""

FROZEN_FEATURES = f"""{IMPUTED_FROM_TRAINING_CTES}
SELECT passenger_id, {BASIC_COLUMNS}, {BASIC_INDICATORS} AS indicators
FROM filled_from_training WHERE NOT is_train
"""

TICKET_GROUPS = f"""{PASSENGER_CTES}
SELECT ticket, count(*) AS ticket_group, count(*) FILTER (is_train) AS train_members
FROM population WHERE ticket IS NOT NULL GROUP BY ticket
"""

CURRENT_FAMILY_RATES = f"""{ELIGIBLE_CTES}, {USABLE_PREDICTION_CTES}, labelled AS (
    SELECT family_key, is_train, CASE WHEN is_train THEN e.survived ELSE o.survived END AS outcome
    FROM eligible e LEFT JOIN outcomes o USING (passenger_id)
)
SELECT family_key, count(*) AS members, count(*) FILTER (NOT is_train) AS released,
    sum(outcome)::BIGINT AS survivors, avg(outcome) AS survival_rate,
    (avg(outcome) > 0.5)::INT AS verdict
FROM labelled WHERE outcome IS NOT NULL GROUP BY family_key
"""

DAILY_ACCURACY = f"""WITH {USABLE_PREDICTION_CTES}
SELECT submission_id, board, make_timestamp(epoch_us(released_at))::DATE AS release_day,
    count(*) AS scored, count(*) FILTER (predicted = survived) AS correct,
    avg((predicted = survived)::INT) AS accuracy
FROM usable JOIN outcomes USING (passenger_id)
GROUP BY submission_id, board, release_day
"""
