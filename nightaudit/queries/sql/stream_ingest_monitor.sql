SELECT timezone('UTC', date_trunc('hour', timezone('UTC', landed_at))) AS hour_start, count(*) AS files,
       count(*) FILTER (is_corrupt) AS corrupt_files,
       count(*) FILTER (NOT is_corrupt AND (hotel_id IS NULL OR metric_date IS NULL)) AS keyless_files,
       count(*) FILTER (occupancy_rate < 0 OR occupancy_rate > 1) AS out_of_range_files,
       count(*) FILTER (timezone('UTC', landed_at)::DATE - metric_date > 1) AS late_files,
       max(timezone('UTC', landed_at)::DATE - metric_date) AS max_delay_days
FROM bronze_web_metrics
GROUP BY ALL
