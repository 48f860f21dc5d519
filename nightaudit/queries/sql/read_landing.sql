SELECT doc ->> 'hotel_id' AS hotel_id, count(*) AS records, count(DISTINCT doc ->> 'metric_date') AS dates,
       min(doc ->> 'metric_date') AS min_date_text, max(doc ->> 'metric_date') AS max_date_text
FROM landed_documents
WHERE doc IS NOT NULL
GROUP BY ALL
