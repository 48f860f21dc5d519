SELECT hotel_id, check_in AS metric_date, sum(total_revenue_eur) AS booked_revenue_eur,
       count(DISTINCT reservation_id) AS reservations_count, avg(adr_eur) AS avg_booking_adr_eur
FROM silver_reservations
GROUP BY ALL
