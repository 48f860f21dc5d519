WITH points AS (
    SELECT market_segment, date_trunc('month', check_in)::DATE AS month_start, days_ahead::BIGINT AS days_ahead,
           check_in - try_cast(booking_ts AS DATE) >= days_ahead AS in_hand, total_revenue_eur
    FROM silver_reservations
    LEFT JOIN silver_hotels USING (hotel_id), unnest([0, 7, 14, 30, 60, 90]) AS point(days_ahead)
)
SELECT market_segment, month_start, days_ahead, count(*) FILTER (in_hand) AS reservations_count,
       coalesce(sum(total_revenue_eur) FILTER (in_hand), 0) AS booked_revenue_eur,
       100 * booked_revenue_eur / nullif(sum(total_revenue_eur), 0) AS pct_of_final_revenue
FROM points
GROUP BY market_segment, month_start, days_ahead
