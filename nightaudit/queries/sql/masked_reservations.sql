SELECT silver_reservations.* REPLACE (CASE WHEN country = 'XA' THEN guests END AS guests), country
FROM silver_reservations
JOIN silver_hotels USING (hotel_id)
WHERE country IN ('XA', 'XB')
