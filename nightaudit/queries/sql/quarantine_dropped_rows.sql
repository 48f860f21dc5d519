SELECT table_name, row_key, hotel_id, string_agg(rule_name, ',' ORDER BY rule_name) AS failed_rules
FROM rule_outcomes
WHERE is_row AND rule_action = 'drop' AND outcome IS NOT TRUE
GROUP BY ALL
