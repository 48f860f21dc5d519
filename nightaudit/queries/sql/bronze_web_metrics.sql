SELECT file_path AS _file_path, landed_at, 'mock_http_fanout' AS _source, doc IS NULL AS is_corrupt,
       CASE WHEN json_type(doc, 'hotel_id') = 'VARCHAR' THEN doc ->> 'hotel_id' END AS hotel_id,
       CASE WHEN regexp_full_match(doc ->> 'metric_date', '\d{4}-\d\d-\d\d') AND (doc ->> 'metric_date') >= '0001'
            THEN try_cast(doc ->> 'metric_date' AS DATE) END AS metric_date,
       CASE WHEN json_type(doc, 'rooms_total') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'rooms_total' AS BIGINT) END AS rooms_total,
       CASE WHEN json_type(doc, 'rooms_occupied') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'rooms_occupied' AS BIGINT) END AS rooms_occupied,
       CASE WHEN json_type(doc, 'occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'occupancy_rate')::DOUBLE END AS occupancy_rate,
       CASE WHEN json_type(doc, 'adr_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'adr_eur')::DOUBLE END AS adr_eur,
       CASE WHEN json_type(doc, 'daily_revenue_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'daily_revenue_eur')::DOUBLE END AS daily_revenue_eur,
       CASE WHEN json_type(doc, 'walkins') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'walkins' AS BIGINT) END AS walkins,
       CASE WHEN json_type(doc, 'cancellations') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'cancellations' AS BIGINT) END AS cancellations,
       CASE WHEN json_type(doc, 'nps_responses') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'nps_responses' AS BIGINT) END AS nps_responses,
       CASE WHEN json_type(doc, 'nps_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> 'nps_score')::DOUBLE END AS nps_score,
       CASE WHEN json_type(doc, 'source_endpoint') = 'VARCHAR' THEN doc ->> 'source_endpoint' END AS source_endpoint,
       CASE WHEN json_type(doc, 'ingested_at') = 'VARCHAR' THEN doc ->> 'ingested_at' END AS ingested_at
FROM landed_documents
