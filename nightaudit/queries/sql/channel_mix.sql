WITH mix AS (
    SELECT date_trunc('month', check_in)::DATE AS month_start, market_segment,
           if(channel IN ('DIRECT', 'BOOKING', 'EXPEDIA', 'HOTELBEDS', 'TUI', 'TRAVEL_AGENT'), channel, 'OTHER')
               AS channel,
           count(*) AS reservations_count, sum(total_revenue_eur) AS booked_revenue_eur,
           avg(adr_eur) AS avg_booking_adr_eur
    FROM silver_reservations
    LEFT JOIN silver_hotels USING (hotel_id)
    GROUP BY ALL
)
SELECT *, 100 * booked_revenue_eur / nullif(sum(booked_revenue_eur) OVER (PARTITION BY month_start, market_segment), 0)
           AS revenue_share_pct
FROM mix
