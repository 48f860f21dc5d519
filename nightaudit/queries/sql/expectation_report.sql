SELECT table_name, rule_name, rule_action,
       count(*) FILTER (outcome) AS passed, count(*) FILTER (is_row AND outcome IS NOT TRUE) AS failed
FROM rule_outcomes
GROUP BY ALL
