SELECT file_path, '*' AS field_name, 'corrupt' AS problem, body AS raw_value FROM landed_documents WHERE doc IS NULL
UNION ALL
SELECT file_path, field_name, 'wrong_type', raw_value
FROM landed_fields
JOIN payload_fields USING (field_name)
WHERE kind <> expected_kind AND NOT (kind = 'bigint' AND expected_kind = 'double')
UNION ALL
SELECT file_path, field_name, 'bad_date', raw_value
FROM landed_fields
JOIN bronze_web_metrics ON _file_path = file_path
WHERE field_name = 'metric_date' AND kind = 'string' AND metric_date IS NULL
