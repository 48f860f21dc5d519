SELECT table_name, rule_name, row_key, hotel_id
FROM rule_outcomes
ANTI JOIN quarantine_dropped_rows USING (table_name, row_key)
WHERE is_row AND rule_action = 'warn' AND outcome IS NOT TRUE
