SELECT hotel_id, DATE '2024-06-07' - unnest(range(1, 61))::INTEGER AS request_date, endpoint_url, auth_method,
       params_json, rooms, market_segment, country,
       CASE WHEN silver_hotels.hotel_id IS NULL THEN 'unknown_hotel' END AS error
FROM control_endpoints
LEFT JOIN silver_hotels USING (hotel_id)
WHERE control_endpoints.active
