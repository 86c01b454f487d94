"""Reference DuckDB SQL for the submission queries, written for clarity rather than scale."""

from muster.queries.passengers_sql import PASSENGER_CTES

USABLE_PREDICTION_CTES = """usable AS (
    SELECT submission_id, passenger_id, min(survived) AS predicted
    FROM submission_rows WHERE passenger_id IS NOT NULL
    GROUP BY submission_id, passenger_id
    HAVING count(*) IN (count(*) FILTER (survived = 0), count(*) FILTER (survived = 1))
), outcomes AS (
    SELECT DISTINCT * FROM holdout_labels
)"""

SUBMISSION_VALIDATION = """
SELECT *, missing_ids + unknown_rows + repeated_ids + bad_values = 0 AS is_valid
FROM (
    SELECT submission_id,
        count(copies) AS row_count,
        (SELECT count(*) FROM passengers_test) - count(DISTINCT t.passenger_id) AS missing_ids,
        count(copies) - count(t.passenger_id) AS unknown_rows,
        count(DISTINCT r.passenger_id) FILTER (copies > 1) AS repeated_ids,
        count(copies) - count(*) FILTER (survived IN (0, 1)) AS bad_values
    FROM submissions
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY submission_id, passenger_id) AS copies
        FROM submission_rows
    ) r USING (submission_id)
    LEFT JOIN passengers_test t ON t.passenger_id = r.passenger_id
    GROUP BY submission_id
)
"""

USABLE_PREDICTIONS = f"""WITH {USABLE_PREDICTION_CTES}
SELECT submission_id, passenger_id, predicted AS survived FROM usable
"""

PREDICTION_SUMMARY = f"""WITH {USABLE_PREDICTION_CTES}
SELECT s.submission_id,
    (SELECT count(*) FROM submission_rows r WHERE r.submission_id = s.submission_id) AS row_count,
    count(predicted) AS predictions, count(*) FILTER (predicted = 1) AS survivors,
    avg(predicted) AS survivor_share
FROM submissions s LEFT JOIN usable USING (submission_id)
GROUP BY s.submission_id
"""

HOLDOUT_RANKING = f"""WITH {USABLE_PREDICTION_CTES}, faults AS ({SUBMISSION_VALIDATION}), results AS (
    SELECT submission_id, scored, claimed_cv,
        avg((predicted = survived)::INT) FILTER (scored AND board = 'public') AS public_accuracy,
        avg((predicted = survived)::INT) FILTER (scored AND board = 'private') AS private_accuracy
    FROM (
        SELECT *, is_valid AND submitted_at IS NOT NULL AS scored
        FROM submissions JOIN faults USING (submission_id)
    )
    LEFT JOIN (usable JOIN outcomes USING (passenger_id)) USING (submission_id)
    GROUP BY submission_id, scored, claimed_cv
), ranked AS (
    SELECT *,
        CASE WHEN scored AND claimed_cv IS NOT NULL THEN (
            SELECT 1 + count(*) FROM results o WHERE o.scored AND o.claimed_cv > r.claimed_cv
        )::INT END AS cv_rank,
        CASE WHEN public_accuracy IS NOT NULL THEN (
            SELECT 1 + count(*) FROM results o WHERE o.public_accuracy > r.public_accuracy
        )::INT END AS public_rank
    FROM results r
)
SELECT *, submission_id IS NOT DISTINCT FROM (
    SELECT min(submission_id) FROM ranked WHERE public_rank = 1
) AS is_best
FROM ranked
"""

ERRORS_BY_SEGMENT = f"""{PASSENGER_CTES}, {USABLE_PREDICTION_CTES}
SELECT submission_id, pclass, title, count(*) AS scored,
    count(*) FILTER (predicted = 1 AND o.survived = 0) AS false_survivors,
    count(*) FILTER (predicted = 0 AND o.survived = 1) AS missed_survivors,
    avg((predicted = o.survived)::INT) AS accuracy
FROM usable JOIN outcomes o USING (passenger_id) JOIN described USING (passenger_id)
WHERE NOT is_train
GROUP BY submission_id, pclass, title
"""

PAIRWISE_AGREEMENT = f"""WITH {USABLE_PREDICTION_CTES}
SELECT a.submission_id AS first_id, b.submission_id AS second_id, count(*) AS shared,
    count(*) FILTER (a.predicted < b.predicted) AS raised,
    count(*) FILTER (a.predicted > b.predicted) AS lowered,
    avg((a.predicted = b.predicted)::INT) AS agreement
FROM usable a JOIN usable b ON a.passenger_id = b.passenger_id AND a.submission_id < b.submission_id
GROUP BY first_id, second_id
"""

CONSENSUS = f"""WITH {USABLE_PREDICTION_CTES}
SELECT passenger_id, count(predicted) AS voters, count(*) FILTER (predicted = 1) AS votes,
    (avg(predicted) > 0.5)::INT AS survived, count(DISTINCT predicted) = 2 AS disputed
FROM passengers_test LEFT JOIN usable USING (passenger_id)
GROUP BY passenger_id
"""

MERGED_LABELLED_TABLE = f"""WITH {USABLE_PREDICTION_CTES}, released AS (
    SELECT t.*, board AS origin, survived FROM passengers_test t JOIN outcomes USING (passenger_id)
)
SELECT passenger_id, 'train' AS origin, * EXCLUDE (passenger_id)
FROM passengers_train ANTI JOIN released USING (passenger_id)
UNION ALL BY NAME
SELECT * FROM released
"""
