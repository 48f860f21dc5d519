SELECT file_path,
       CASE WHEN path_date IS NULL THEN 'irregular_path'
            WHEN path_hotel_id <> hotel_id AND path_date <> metric_date THEN 'both'
            WHEN path_hotel_id <> hotel_id THEN 'hotel'
            WHEN path_date <> metric_date THEN 'date' END AS problem,
       path_hotel_id, path_date, hotel_id AS body_hotel_id, metric_date AS body_date
FROM landed_paths
JOIN bronze_web_metrics ON _file_path = file_path
WHERE problem IS NOT NULL
