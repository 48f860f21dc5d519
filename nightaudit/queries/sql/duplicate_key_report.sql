WITH payloads AS (
    SELECT hotel_id, metric_date, rooms_total, rooms_occupied, occupancy_rate, adr_eur, daily_revenue_eur, walkins,
           cancellations, nps_responses, nps_score, source_endpoint, ingested_at
    FROM bronze_web_metrics
    WHERE hotel_id IS NOT NULL AND metric_date IS NOT NULL
), counted AS (
    SELECT 'hotels' AS table_name, hotel_id AS key_id, NULL::DATE AS key_date, count(*) AS copies,
           count(DISTINCT hotels) AS versions
    FROM hotels GROUP BY ALL
    UNION ALL
    SELECT 'reservations', reservation_id, NULL, count(*), count(DISTINCT reservations) FROM reservations GROUP BY ALL
    UNION ALL
    SELECT 'bronze_web_metrics', hotel_id, metric_date, count(*), count(DISTINCT payloads) FROM payloads GROUP BY ALL
)
SELECT * FROM counted WHERE copies > 1
