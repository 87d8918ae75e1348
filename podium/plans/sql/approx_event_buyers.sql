SELECT event_id, CAST(count(DISTINCT client_id) AS DOUBLE) AS buyers_estimate
FROM purchase WHERE event_id IS NOT NULL GROUP BY event_id
