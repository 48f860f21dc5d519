SELECT *, coalesce(
    CASE WHEN json_valid(body) THEN
        json_type(body, 'hotel_id') = 'VARCHAR' AND (body ->> 'hotel_id') = hotel_id
        AND (body ->> 'metric_date') = request_date::VARCHAR
    END, false) AS recovered
FROM fetch_payloads
ANTI JOIN (SELECT hotel_id, metric_date AS request_date FROM silver_daily_web_metrics) USING (hotel_id, request_date)
