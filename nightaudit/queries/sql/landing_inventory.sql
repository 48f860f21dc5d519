SELECT path_hotel_id AS hotel_id, count(*) AS files, count(DISTINCT path_date) AS day_folders,
       min(path_date) AS first_day, max(path_date) AS last_day, sum(strlen(body))::BIGINT AS total_bytes,
       count(*) FILTER (body = '') AS empty_files, max(landed_at) AS last_landed_at
FROM landed_paths
GROUP BY ALL
