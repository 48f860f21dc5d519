WITH verdicts AS (
    SELECT table_name, row_key,
           bool_or(rule_action = 'drop' AND outcome IS NOT TRUE) FILTER (is_row) AS dropped,
           bool_or(rule_action = 'warn' AND outcome IS NOT TRUE) FILTER (is_row) AS warned
    FROM rule_outcomes
    GROUP BY ALL
)
SELECT table_name, count(dropped) AS rows_checked, count(*) FILTER (dropped) AS rows_dropped,
       count(*) FILTER (warned AND NOT dropped) AS rows_warned, count(*) FILTER (NOT dropped) AS rows_stored
FROM verdicts
GROUP BY ALL
UNION ALL
SELECT 'bronze_web_metrics', count(*), 0, 0, count(*) FROM landed_files
