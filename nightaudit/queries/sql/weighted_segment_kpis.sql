SELECT market_segment, avg(adr_eur) AS avg_adr_eur, avg(nps_score) AS avg_nps_score,
       sum(adr_eur * rooms_occupied) / nullif(sum(rooms_occupied) FILTER (adr_eur IS NOT NULL), 0) AS weighted_adr_eur,
       sum(nps_score * nps_responses) / nullif(sum(nps_responses) FILTER (nps_score IS NOT NULL), 0)
           AS weighted_nps_score,
       sum(walkins)::BIGINT AS total_walkins
FROM gold_hotel_daily_kpis
GROUP BY ALL
