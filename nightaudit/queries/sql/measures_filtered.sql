SELECT destination, metric_date,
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
FROM gold_hotel_daily_kpis
WHERE country IN ('XA', 'XB', 'XC') AND stars >= 4 AND metric_date BETWEEN '2024-03-01' AND '2024-05-31'
GROUP BY ALL
