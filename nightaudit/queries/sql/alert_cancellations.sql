SELECT hotel_id, metric_date, hotel_name, cancellations AS total_cancellations
FROM gold_hotel_daily_kpis
WHERE cancellations > 30
