SELECT file_path, landed_at, field.key AS field_name, field.value ->> '$' AS raw_value,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT') AND try_cast(raw_value AS BIGINT) IS NOT NULL THEN 'bigint'
            WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
            WHEN field.type = 'BOOLEAN' THEN 'boolean'
            WHEN field.type = 'ARRAY' THEN 'array'
            WHEN field.type = 'OBJECT' THEN 'struct'
            WHEN field.type = 'VARCHAR' THEN 'string' END AS kind
FROM landed_documents, json_each(doc) AS field
