SELECT hotel_id, count(*) AS requests, sum(attempts)::BIGINT AS calls, count(body) AS deliveries,
       count(body) FILTER (attempts > 1) AS saved_by_retry, count(*) - count(http_status) AS timed_out,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status // 100 = 4) - throttled AS refused,
       count(*) FILTER (http_status // 100 = 5) AS server_faults,
       requests - deliveries - timed_out - throttled - refused - server_faults AS other,
       max(if(delivered, request_date, NULL)) AS last_delivered_day
FROM fetch_payloads
GROUP BY ALL
