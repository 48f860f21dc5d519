WITH weeks AS (
    SELECT hotel_id, date_trunc('week', metric_date)::DATE AS week_start,
           sum(daily_revenue_eur) / nullif(sum(rooms_total), 0) AS revpar_eur
    FROM gold_hotel_daily_kpis
    GROUP BY ALL
)
SELECT later.*, earlier.revpar_eur AS previous_revpar_eur,
       100 * (earlier.revpar_eur - later.revpar_eur) / earlier.revpar_eur AS drop_pct
FROM weeks AS later
JOIN weeks AS earlier ON earlier.hotel_id = later.hotel_id AND earlier.week_start = later.week_start - 7
WHERE earlier.revpar_eur > 0 AND round(drop_pct, 6) > 15
