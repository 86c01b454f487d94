"""DuckDB reference SQL for the CSV ingestion queries. Not optimized for scale."""

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'
IS_INTEGER = "regexp_full_match(x, '-?[0-9]+')"
IS_DECIMAL = r"regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')"

SPLIT_CTES = f"""
WITH split AS (
    SELECT *,
        any_value(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS header,
        regexp_full_match(line_text || ',', '(?:{CSV_FIELD_PATTERN},)*') AS quotes_close,
        [
            CASE WHEN content NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN content END
            FOR content IN [
                CASE WHEN field LIKE '"%'
                     THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                         || regexp_replace(field, '^"(?:[^"]|"")*"', '')
                     ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN},', 1)
            ]
        ] AS fields
    FROM csv_lines WHERE line_text <> ''
)"""

VALIDATION_CTES = f"""{SPLIT_CTES}, aligned AS (
    SELECT *, CASE header
        WHEN 'PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked'
            THEN fields
        WHEN 'PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked'
            THEN [fields[1], NULL] || fields[2:]
        END AS f
    FROM split
), checked AS (
    SELECT file_name, line_no, exported_at, line_text,
        try_cast(f[1] AS BIGINT) AS passenger_id, try_cast(f[2] AS INT) AS survived,
        try_cast(f[3] AS INT) AS pclass, f[4] AS full_name, f[5] AS sex,
        try_cast(f[6] AS DOUBLE) AS age, try_cast(f[7] AS INT) AS sibsp,
        try_cast(f[8] AS INT) AS parch, f[9] AS ticket, try_cast(f[10] AS DOUBLE) AS fare,
        f[11] AS cabin, f[12] AS embarked,
        CASE WHEN f IS NULL THEN 'header'
             WHEN NOT quotes_close OR len(f) <> 12 THEN 'shape'
             WHEN list_bool_or([NOT {IS_INTEGER} FOR x IN [f[1], f[2], f[3], f[7], f[8]]])
                 OR list_bool_or([NOT {IS_DECIMAL} FOR x IN [f[6], f[10]]])
                 OR list_count([f[1], f[2], f[3], f[7], f[8]])
                     > list_count([passenger_id, survived, pclass, sibsp, parch])
                 OR isinf(age) OR isinf(fare) THEN 'number'
             WHEN list_count([f[1], f[3], f[4], f[7], f[8]]) < 5 THEN 'missing'
             WHEN header LIKE '%Survived%' AND coalesce(survived, -1) NOT IN (0, 1) THEN 'label'
        END AS reason
    FROM aligned WHERE line_no <> 1 OR f IS NULL
)"""

ACCEPTED_LINES = f"""{VALIDATION_CTES}
SELECT * EXCLUDE (exported_at, line_text, reason) FROM checked WHERE reason IS NULL
"""

REJECTED_LINES = f"""{VALIDATION_CTES}
SELECT file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
"""

INFERRED_COLUMN_TYPES = f"""{SPLIT_CTES}, headings AS (
    SELECT file_name, generate_subscripts(string_split(header, ','), 1)::INT AS column_no,
        unnest(string_split(header, ',')) AS column_name
    FROM split WHERE line_no = 1
), contents AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS x
    FROM split WHERE line_no > 1 AND quotes_close AND len(fields) = len(string_split(header, ','))
)
SELECT file_name, column_no, column_name,
    CASE WHEN count(x) = 0 THEN 'empty'
         WHEN bool_and({IS_INTEGER}) AND count(try_cast(x AS BIGINT)) = count(x) THEN 'bigint'
         WHEN bool_and({IS_DECIMAL}) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(x) AS present, count(contents.column_no) - count(x) AS missing
FROM headings LEFT JOIN contents USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""

INFERRED_VALUES = f"""{SPLIT_CTES}, contents AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS x
    FROM split WHERE line_no > 1 AND quotes_close AND len(fields) = len(string_split(header, ','))
)
SELECT file_name, line_no, column_no, column_name, inferred_type,
    CASE inferred_type WHEN 'bigint' THEN try_cast(x AS BIGINT) END AS bigint_value,
    CASE inferred_type WHEN 'double' THEN try_cast(x AS DOUBLE) END AS double_value,
    CASE inferred_type WHEN 'string' THEN x END AS string_value
FROM contents JOIN ({INFERRED_COLUMN_TYPES}) USING (file_name, column_no)
"""
