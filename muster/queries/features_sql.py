"""DuckDB reference SQL for the feature queries. Not optimized for scale."""

from muster.queries.passengers_sql import LEVEL_CTES, PASSENGER_CTES


def _one_hot_sql(columns: tuple[str, ...], source: str) -> str:
    return " || ".join(f"""list_transform(
            (SELECT list_sort(list(DISTINCT seen.{column}))[2:] FROM {source}),
            lambda level: (level = {column})::INT
        )""" for column in columns)


BASIC_INDICATORS = _one_hot_sql(
    ("embarked", "title"), "described seen WHERE seen.is_train"
)
GROUPED_INDICATORS = _one_hot_sql(("embarked", "title", "deck"), "described seen")
BIN_INDICATORS = """
    [(family_bin IS NOT DISTINCT FROM name)::INT FOR name IN ['small', 'large']]
    || [(age_bin IS NOT DISTINCT FROM name)::INT FOR name IN ['teen', 'adult', 'mid', 'senior']]
"""
BASIC_COLUMNS = "pclass, is_male, age, fare, family_size, is_alone, has_cabin"
GROUPED_COLUMNS = (
    "pclass, is_male, age, fare_per, family_size, is_alone, has_cabin, ticket_group"
)

BASIC_FEATURES = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, survived, {BASIC_COLUMNS}, {BASIC_INDICATORS} AS indicators
FROM filled
"""

GROUPED_FEATURES = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, survived, {GROUPED_COLUMNS}, {GROUPED_INDICATORS} AS indicators
FROM binned
"""

BINNED_FEATURES = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, survived, {GROUPED_COLUMNS},
    {GROUPED_INDICATORS} || {BIN_INDICATORS} AS indicators
FROM binned
"""

SCALER_CTES = f"""{LEVEL_CTES}, vectors AS (
    SELECT is_train, passenger_id,
        [{GROUPED_COLUMNS}]::DOUBLE[] || ({GROUPED_INDICATORS} || {BIN_INDICATORS})::DOUBLE[] AS raw
    FROM binned
), entries AS (
    SELECT is_train, passenger_id, generate_subscripts(raw, 1)::INT AS feature_no, unnest(raw) AS x
    FROM vectors
), scaler AS (
    SELECT feature_no, count(x) AS known, coalesce(avg(x), 0) AS mean,
        CASE WHEN min(x) < max(x) THEN stddev_pop(x) ELSE 1 END AS scale
    FROM entries WHERE is_train GROUP BY feature_no
)"""

SCALER_STATISTICS = f"""{SCALER_CTES}
SELECT (
    SELECT string_split('{GROUPED_COLUMNS}', ', ') || list(
        feature || '_' || level
        ORDER BY list_position(['embarked', 'title', 'deck', 'family_bin', 'age_bin'], feature),
            level_no
    )
    FROM levels WHERE level_no > 1
)[feature_no] AS feature, *
FROM scaler
"""

STANDARDIZED_FEATURES = f"""{SCALER_CTES}
SELECT is_train, passenger_id, list(coalesce((x - mean) / scale, 0) ORDER BY feature_no) AS features
FROM entries JOIN scaler USING (feature_no)
GROUP BY is_train, passenger_id
"""

REFRESHED_FEATURES = f"""{PASSENGER_CTES}, first_build AS (
    SELECT is_train, passenger_id,
        coalesce(age, median(age) OVER (PARTITION BY title)) AS first_age,
        coalesce(fare, median(fare) OVER ()) AS first_fare,
        nullif(count(ticket) OVER (PARTITION BY ticket), 0) AS first_group
    FROM described WHERE is_train
)
SELECT is_train, passenger_id, age, fare, ticket_group, fare_per,
    CASE WHEN NOT is_train THEN 'inserted'
         WHEN age IS DISTINCT FROM first_age OR fare IS DISTINCT FROM first_fare
             OR ticket_group IS DISTINCT FROM first_group THEN 'updated'
         ELSE 'unchanged' END AS status
FROM binned LEFT JOIN first_build USING (is_train, passenger_id)
"""


def _value_counts_sql(columns: list[str], sql_type: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS feature, {column}::{sql_type} AS x,
            count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS test
        FROM binned WHERE {column} IS NOT NULL GROUP BY {column}"""
        for column in columns
    )


_NUMERIC_COLUMNS = [*GROUPED_COLUMNS.split(", "), "fare"]
_CATEGORICAL_COLUMNS = ["embarked", "title", "deck"]

DISTRIBUTION_DISTANCES = f"""{PASSENGER_CTES}, gaps AS (
    SELECT feature, train, test, true AS is_number,
        abs(sum(train) OVER so_far / sum(train) OVER whole
            - sum(test) OVER so_far / sum(test) OVER whole) AS gap,
        x < min(x) FILTER (train > 0) OVER whole
            OR x > max(x) FILTER (train > 0) OVER whole AS is_unseen
    FROM ({_value_counts_sql(_NUMERIC_COLUMNS, "DOUBLE")})
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
    UNION ALL
    SELECT feature, train, test, false,
        abs(train / sum(train) OVER whole - test / sum(test) OVER whole), train = 0
    FROM ({_value_counts_sql(_CATEGORICAL_COLUMNS, "VARCHAR")})
    WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(train), 0)::BIGINT AS train_values,
    coalesce(sum(test), 0)::BIGINT AS test_values,
    CASE WHEN least(train_values, test_values) = 0 THEN NULL
         WHEN bool_or(is_number) THEN max(gap) ELSE sum(gap) / 2 END AS distance,
    CASE WHEN distance IS NOT NULL THEN sum(test * is_unseen::INT)::BIGINT END AS unseen
FROM (SELECT unnest({_NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS}) AS feature) LEFT JOIN gaps USING (feature)
GROUP BY feature
"""
