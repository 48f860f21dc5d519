WITH missing AS (
    SELECT hotel_id, request_date,
           request_date - (row_number() OVER (PARTITION BY hotel_id ORDER BY request_date))::INTEGER AS run
    FROM fanout_requests
    ANTI JOIN (SELECT hotel_id, metric_date AS request_date FROM silver_daily_web_metrics)
        USING (hotel_id, request_date)
)
SELECT hotel_id, min(request_date) AS gap_start, max(request_date) AS gap_end, count(*) AS missing_days
FROM missing
GROUP BY hotel_id, run
