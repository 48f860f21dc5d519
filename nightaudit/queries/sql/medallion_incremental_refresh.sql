SELECT * EXCLUDE (_file_path, landed_at),
       CASE WHEN landed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 1
            WHEN landed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' THEN 2 ELSE 3 END::BIGINT AS first_run
FROM checked_hotel_days
WHERE revpar_eur >= 0 AND occupancy_pct BETWEEN 0 AND 100
