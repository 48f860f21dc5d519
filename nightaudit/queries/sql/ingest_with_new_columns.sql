WITH further AS (
    SELECT field_name, kind,
           CASE WHEN landed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 1
                WHEN landed_at < TIMESTAMPTZ '2024-05-01 00:00:00+00' THEN 2 ELSE 3 END::BIGINT AS run
    FROM landed_fields
    ANTI JOIN payload_fields USING (field_name)
    WHERE kind IS NOT NULL
), added AS (
    SELECT field_name, run AS added_in_run,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type
    FROM further
    GROUP BY field_name, run
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY run) = 1
)
SELECT field_name, data_type, added_in_run, count(*) AS filled_rows,
       (SELECT count(*) FROM landed_files) - count(*) AS null_rows
FROM added
JOIN further USING (field_name)
WHERE kind = data_type OR data_type = 'string' OR (data_type = 'double' AND kind = 'bigint')
GROUP BY field_name, data_type, added_in_run
