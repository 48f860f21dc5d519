WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint_url, request_date ORDER BY response_id) AS attempts
    FROM endpoint_responses
), calls AS (
    SELECT hotel_id, request_date, endpoint_url, unnest(range(1, 4)) AS attempts
    FROM fanout_requests
    WHERE error IS NULL
)
SELECT hotel_id, request_date, attempts, http_status,
       coalesce(http_status = 200 AND answers.body IS NOT NULL, false) AS delivered,
       CASE WHEN http_status = 200 THEN answers.body END AS body
FROM calls
LEFT JOIN answers USING (endpoint_url, request_date, attempts)
WHERE attempts = 3 OR (http_status <> 429 AND http_status NOT BETWEEN 500 AND 599)
QUALIFY row_number() OVER (PARTITION BY hotel_id, request_date ORDER BY attempts) = 1
