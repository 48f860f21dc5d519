SELECT market_segment,
       coalesce(sum(daily_revenue_eur) FILTER (month(metric_date) = 4), 0) AS previous_revenue_eur,
       coalesce(sum(daily_revenue_eur) FILTER (month(metric_date) = 5), 0) AS revenue_eur,
       coalesce(sum(rooms_occupied) FILTER (month(metric_date) = 4), 0)::BIGINT AS previous_rooms_sold,
       coalesce(sum(rooms_occupied) FILTER (month(metric_date) = 5), 0)::BIGINT AS rooms_sold,
       revenue_eur - previous_revenue_eur AS change_eur,
       (rooms_sold - previous_rooms_sold) * previous_revenue_eur / nullif(previous_rooms_sold, 0) AS volume_effect_eur,
       change_eur - volume_effect_eur AS rate_effect_eur
FROM gold_hotel_daily_kpis
WHERE rooms_occupied IS NOT NULL AND metric_date BETWEEN '2024-04-01' AND '2024-05-31'
GROUP BY market_segment
