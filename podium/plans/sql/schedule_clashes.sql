WITH e AS (
  SELECT DISTINCT n.photographer_id, n.event_id, v.start_date, v.end_date
  FROM enrollment n JOIN sport_event v USING (event_id) WHERE v.start_date <= v.end_date
)
SELECT a.photographer_id, a.event_id, a.start_date, a.end_date, count(*) AS clashes,
       (SELECT count(*) FROM purchase p JOIN photo_package k USING (package_id)
        WHERE p.event_id = a.event_id AND k.photographer_id = a.photographer_id) AS purchases
FROM e a JOIN e b ON a.photographer_id = b.photographer_id AND a.event_id <> b.event_id
                 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
