SELECT coalesce(nullif(concat_ws(',',
           if(grouping(month_start) = 0, 'month_start', NULL),
           if(grouping(country) = 0, 'country', NULL),
           if(grouping(market_segment) = 0, 'market_segment', NULL)
       ), ''), 'all') AS grain,
       month_start, country, market_segment,
       sum(daily_revenue_eur) AS total_revenue_eur,
       avg(revpar_eur) AS avg_revpar_eur,
       avg(adr_eur) AS avg_adr_eur,
       avg(occupancy_pct) AS avg_occupancy_pct,
       sum(rooms_occupied)::BIGINT AS total_rooms_occupied,
       sum(rooms_total)::BIGINT AS total_rooms_available,
       sum(reservations_count)::BIGINT AS total_reservations,
       sum(cancellations)::BIGINT AS total_cancellations,
       avg(nps_score) AS avg_nps_score,
       sum(gop_proxy_eur) AS total_gop_proxy_eur,
       100.0::DOUBLE * sum(rooms_occupied) / nullif(sum(rooms_total), 0) AS portfolio_occupancy_pct,
       sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS portfolio_revpar_eur
FROM (SELECT *, date_trunc('month', metric_date)::DATE AS month_start FROM gold_hotel_daily_kpis)
GROUP BY CUBE (month_start, country, market_segment)
