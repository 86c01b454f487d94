"""Reference DuckDB SQL for the passenger queries, written for clarity rather than scale."""

TRIM_PATTERN = r"'^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$'"

PASSENGER_CTES = rf"""
WITH population AS (
    SELECT true AS is_train, * FROM passengers_train
    UNION ALL BY NAME
    SELECT false AS is_train, * FROM passengers_test
), parsed AS (
    SELECT *,
        regexp_replace(split_part(full_name, ',', 1), {TRIM_PATTERN}, '', 'g') AS surname,
        regexp_replace(
            nullif(regexp_extract(full_name, ',([^.]+)\.', 1), ''), {TRIM_PATTERN}, '', 'g'
        ) AS raw_title,
        regexp_replace(
            regexp_replace(ticket, '[0-9]', '', 'g'), {TRIM_PATTERN}, '', 'g'
        ) AS ticket_prefix,
        left(regexp_extract(coalesce(ticket, ''), '[0-9]+$'), -1) AS ticket_stem
    FROM population
), described AS (
    SELECT * REPLACE (coalesce(embarked, 'S') AS embarked),
        CASE WHEN raw_title IN ('Mr', 'Miss', 'Mrs', 'Master') THEN raw_title
             WHEN raw_title IN ('Mlle', 'Ms') THEN 'Miss'
             WHEN raw_title = 'Mme' THEN 'Mrs'
             ELSE 'Rare' END AS title,
        surname || '-' || pclass || '-' || ticket_stem AS family_key,
        (sex IS NOT DISTINCT FROM 'male')::INT AS is_male,
        sibsp + parch + 1 AS family_size,
        (sibsp + parch = 0)::INT AS is_alone,
        (cabin IS NOT NULL)::INT AS has_cabin,
        coalesce(nullif(left(cabin, 1), ''), 'U') AS deck
    FROM parsed
), filled AS (
    SELECT * REPLACE (
            coalesce(age, median(age) OVER (PARTITION BY title)) AS age,
            coalesce(fare, median(fare) OVER ()) AS fare
        ),
        described.age IS NULL AS age_was_missing,
        described.fare IS NULL AS fare_was_missing,
        nullif(count(ticket) OVER (PARTITION BY ticket), 0) AS ticket_group
    FROM described
), binned AS (
    SELECT *,
        fare / ticket_group AS fare_per,
        CASE WHEN age > 200 THEN NULL WHEN age > 60 THEN 'senior' WHEN age > 35 THEN 'mid'
             WHEN age > 18 THEN 'adult' WHEN age > 12 THEN 'teen' WHEN age > 0 THEN 'child'
        END AS age_bin,
        CASE WHEN family_size = 1 THEN 'alone' WHEN family_size BETWEEN 2 AND 4 THEN 'small'
             WHEN family_size BETWEEN 5 AND 20 THEN 'large'
        END AS family_bin
    FROM filled
)"""

COMBINED_POPULATION = f"{PASSENGER_CTES} SELECT * FROM population"

INPUT_PROBLEMS = f"""{PASSENGER_CTES}, checks AS (
    SELECT is_train, passenger_id,
        coalesce(raw_title, '') = '' AS no_title,
        coalesce(sex, '') NOT IN ('male', 'female') AS unknown_sex,
        age <= 0 OR age > 200 AS age_out_of_range,
        sibsp + parch >= 20 AS family_too_large,
        ticket IS NULL AS no_ticket,
        embarked NOT IN ('C', 'Q', 'S') AS unknown_port
    FROM parsed
)
SELECT is_train, passenger_id, problem
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (is_train, passenger_id)) INTO NAME problem VALUE found)
WHERE found
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""
    SELECT {table == "passengers_train"} AS is_train, '{column}' AS column_name,
        count(*) AS passengers, count(*) - count({column}) AS missing,
        count(DISTINCT {column}) AS distinct_values,
        min({column if is_numeric else "NULL"})::DOUBLE AS min_value,
        max({column if is_numeric else "NULL"})::DOUBLE AS max_value
    FROM {table}"""
    for table in ("passengers_train", "passengers_test")
    for is_numeric, columns in (
        (True, ("pclass", "age", "sibsp", "parch", "fare")),
        (False, ("full_name", "sex", "ticket", "cabin", "embarked")),
    )
    for column in columns
)

NAME_PARTS = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, surname, raw_title, title FROM described
"""

TITLE_FREQUENCIES = f"""{PASSENGER_CTES}
SELECT coalesce(raw_title, '') AS raw_title, title,
    count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows,
    avg(survived) AS survival_rate
FROM described GROUP BY 1, 2
"""

FAMILY_KEYS = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, ticket_prefix, ticket_stem, family_key FROM described
"""

PASSENGER_FLAGS = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, is_male, family_size, is_alone, has_cabin, deck, embarked
FROM described
"""

AGE_AND_FAMILY_BINS = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, age, age_bin, family_size, family_bin FROM binned
"""

IMPUTED_FARES = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, fare, fare_was_missing AS was_missing FROM filled
"""

AGE_MEDIANS_BY_TITLE = f"""{PASSENGER_CTES}
SELECT title, count(*) AS passengers, count(age) AS known_ages, median(age) AS median_age
FROM described GROUP BY title
"""

IMPUTED_AGES = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, title, age, age_was_missing AS was_missing FROM filled
"""

IMPUTED_FROM_TRAINING_CTES = f"""{PASSENGER_CTES}, filled_from_training AS (
    SELECT * REPLACE (
        coalesce(age, median(age) FILTER (is_train) OVER (PARTITION BY title)) AS age,
        coalesce(fare, median(fare) FILTER (is_train) OVER ()) AS fare
    )
    FROM described
)"""

IMPUTED_FROM_TRAINING = f"""{IMPUTED_FROM_TRAINING_CTES}
SELECT passenger_id, title, age, fare, embarked FROM filled_from_training WHERE NOT is_train
"""

TICKET_GROUP_FARES = f"""{PASSENGER_CTES}
SELECT is_train, passenger_id, ticket_group, fare_per FROM binned
"""

LEVEL_CTES = f"""{PASSENGER_CTES}, occurrences AS (
    UNPIVOT (SELECT is_train, embarked, title, deck, family_bin, age_bin FROM binned)
    ON COLUMNS(* EXCLUDE is_train) INTO NAME feature VALUE level
), levels AS (
    SELECT feature, level,
        (row_number() OVER (PARTITION BY feature ORDER BY level))::INT AS level_no
    FROM (SELECT DISTINCT feature, level FROM occurrences WHERE feature NOT LIKE '%bin')
    UNION ALL
    VALUES ('family_bin', 'alone', 1), ('family_bin', 'small', 2), ('family_bin', 'large', 3),
        ('age_bin', 'child', 1), ('age_bin', 'teen', 2), ('age_bin', 'adult', 3),
        ('age_bin', 'mid', 4), ('age_bin', 'senior', 5)
)"""

CATEGORY_LEVELS = f"""{LEVEL_CTES}
SELECT feature, level, level_no,
    CASE WHEN level_no > 1 THEN feature || '_' || level END AS indicator,
    count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows
FROM levels LEFT JOIN occurrences USING (feature, level)
GROUP BY ALL
"""
