"""DuckDB reference SQL for the family queries. Not optimized for scale."""

from muster.queries.passengers_sql import PASSENGER_CTES
from muster.queries.submissions_sql import USABLE_PREDICTION_CTES

ELIGIBLE_CTES = f"""{PASSENGER_CTES}, eligible AS (
    SELECT * FROM filled WHERE sex = 'female' OR age < 16
)"""

WOMEN_AND_CHILDREN = f"""{ELIGIBLE_CTES}
SELECT is_train, passenger_id, family_key, age,
    (sex = 'female') IS TRUE AS is_female, (age < 16) IS TRUE AS is_child
FROM eligible
"""

FAMILY_SURVIVAL_RATES = f"""{ELIGIBLE_CTES}
SELECT family_key, count(*) AS members, sum(survived)::BIGINT AS survivors,
    avg(survived) AS survival_rate, (avg(survived) > 0.5)::INT AS verdict, count(*) > 1 AS has_peers
FROM eligible WHERE is_train GROUP BY family_key
"""

LEAVE_ONE_OUT_RATES = f"""{ELIGIBLE_CTES}
SELECT own.passenger_id, family_key, count(*) AS peers, avg(other.survived) AS peer_rate,
    (avg(other.survived) > 0.5)::INT AS verdict
FROM eligible own JOIN eligible other USING (family_key)
WHERE own.is_train AND other.is_train AND own.passenger_id <> other.passenger_id
GROUP BY own.passenger_id, family_key
"""

ACCURACY_BY_PEER_COUNT = f"""
SELECT CASE WHEN peers = 1 THEN 'one' WHEN peers = 2 THEN 'two' WHEN peers < 6 THEN 'three to five'
            ELSE 'six or more' END AS relatives,
    peer_rate IN (0, 1) AS unanimous, count(*) AS covered,
    count(*) FILTER (verdict = survived) AS correct, avg((verdict = survived)::INT) AS accuracy
FROM ({LEAVE_ONE_OUT_RATES}) JOIN passengers_train USING (passenger_id)
GROUP BY relatives, unanimous
"""

OVERRIDE_CTES = f"""{ELIGIBLE_CTES}, {USABLE_PREDICTION_CTES}, verdicts AS (
    SELECT own.passenger_id, (avg(other.survived) > 0.5)::INT AS verdict
    FROM eligible own JOIN eligible other USING (family_key)
    WHERE NOT own.is_train AND other.is_train
    GROUP BY own.passenger_id
), corrected AS (
    SELECT submission_id, passenger_id, predicted AS base, verdict IS NOT NULL AS matched,
        coalesce(verdict, predicted) AS survived, (verdict <> predicted) IS TRUE AS changed
    FROM usable SEMI JOIN passengers_test USING (passenger_id)
    LEFT JOIN verdicts USING (passenger_id)
)"""

CORRECTED_PREDICTIONS = f"{OVERRIDE_CTES} SELECT * FROM corrected"

CORRECTION_EFFECT = f"""{OVERRIDE_CTES}
SELECT submission_id, count(*) AS predictions, count(*) FILTER (matched) AS matched,
    count(*) FILTER (changed) AS changed, count(o.survived) AS scored,
    avg((base = o.survived)::INT) AS accuracy_before,
    avg((c.survived = o.survived)::INT) AS accuracy_after,
    (sum((c.survived = o.survived)::INT) - sum((base = o.survived)::INT)) / scored AS uplift
FROM corrected c LEFT JOIN outcomes o USING (passenger_id)
GROUP BY submission_id
"""

FAMILY_DEFINITION_COMPARISON = f"""{ELIGIBLE_CTES}, keyed AS (
    SELECT survived, unnest(['family_key', 'surname_prefix', 'ticket']) AS key_kind,
        unnest([[family_key], [surname, ticket_prefix], [ticket]]) AS parts
    FROM eligible WHERE is_train
), judged AS (
    SELECT *, count(*) OVER relatives + 1 AS members, avg(survived) OVER relatives AS peer_rate
    FROM keyed WHERE parts[-1] IS NOT NULL
    WINDOW relatives AS (
        PARTITION BY key_kind, parts
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY members > 1
)
SELECT key_kind, count(DISTINCT parts) AS families, count(members) AS covered,
    coalesce(max(members), 0) AS largest,
    count(*) FILTER ((peer_rate > 0.5)::INT = survived) AS correct,
    correct / nullif(covered, 0) AS accuracy
FROM (SELECT unnest(['family_key', 'surname_prefix', 'ticket']) AS key_kind)
LEFT JOIN judged USING (key_kind)
GROUP BY key_kind
"""
