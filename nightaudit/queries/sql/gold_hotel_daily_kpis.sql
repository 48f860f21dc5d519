SELECT * EXCLUDE (_file_path, landed_at)
FROM checked_hotel_days
WHERE revpar_eur >= 0 AND occupancy_pct BETWEEN 0 AND 100
