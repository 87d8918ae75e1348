SELECT c.client_id, count(*) AS null_event_purchases
FROM client c JOIN purchase p ON p.client_id = c.client_id
WHERE p.event_id IS NULL
  AND EXISTS (SELECT 1 FROM sport_event WHERE end_date >= DATE '{as_of}')
GROUP BY c.client_id
