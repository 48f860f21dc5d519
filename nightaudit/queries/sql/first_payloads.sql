SELECT hotel_id, metric_date, rooms_total, rooms_occupied, occupancy_rate, adr_eur, daily_revenue_eur, walkins,
       cancellations, nps_responses, nps_score, source_endpoint, ingested_at, _file_path, landed_at, _source
FROM bronze_web_metrics
QUALIFY row_number() OVER (PARTITION BY hotel_id, metric_date ORDER BY landed_at, _file_path) = 1
