SELECT market_segment, total_revenue_eur,
       100 * total_revenue_eur / nullif(sum(total_revenue_eur) OVER (), 0) AS revenue_share_pct
FROM segment_summary
