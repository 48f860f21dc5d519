SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
       count(*) AS present, count(kind) AS filled
FROM landed_fields
GROUP BY ALL
