WITH documents AS (
    SELECT hotel_id AS requested_hotel, request_date,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM fanout_to_landing
), payloads AS (
    SELECT requested_hotel, request_date,
           CASE WHEN json_type(doc, 'hotel_id') = 'VARCHAR' THEN doc ->> 'hotel_id' END AS hotel_id,
           CASE WHEN regexp_full_match(doc ->> 'metric_date', '\d{4}-\d\d-\d\d') AND (doc ->> 'metric_date') >= '0001'
                THEN try_cast(doc ->> 'metric_date' AS DATE) END AS metric_date,
           CASE WHEN json_type(doc, 'rooms_occupied') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'rooms_occupied' AS BIGINT) END AS rooms_occupied,
           CASE WHEN json_type(doc, 'occupancy_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'occupancy_rate')::DOUBLE END AS occupancy_rate,
           CASE WHEN json_type(doc, 'adr_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'adr_eur')::DOUBLE END AS adr_eur,
           CASE WHEN json_type(doc, 'daily_revenue_eur') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'daily_revenue_eur')::DOUBLE END AS daily_revenue_eur,
           CASE WHEN json_type(doc, 'nps_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> 'nps_score')::DOUBLE END AS nps_score
    FROM documents
), firsts AS (
    SELECT * FROM payloads
    WHERE metric_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_id, metric_date ORDER BY requested_hotel, request_date) = 1
)
SELECT sum(daily_revenue_eur) AS total_revenue,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms), 0) AS occupancy_pct,
       sum(daily_revenue_eur) / nullif(sum(rooms), 0) AS revpar, avg(adr_eur) AS adr, avg(nps_score) AS nps
FROM firsts
JOIN silver_hotels USING (hotel_id)
WHERE round((daily_revenue_eur / nullif(rooms, 0))::VARCHAR::DECIMAL(38, 20), 2) >= 0
  AND occupancy_rate * 100 BETWEEN 0 AND 100
