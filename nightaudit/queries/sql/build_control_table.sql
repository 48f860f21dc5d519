SELECT DISTINCT hotel_id, 'https://feeds.hotels.example/v1/hotels/' || hotel_id || '/daily_metrics' AS endpoint_url,
       'OAUTH2' AS auth_method, '{"include":"occupancy,revenue,walkins,cancellations"}' AS params_json, true AS active
FROM hotels
