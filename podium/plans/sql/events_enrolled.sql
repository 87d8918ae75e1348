SELECT f.photographer_id,
       (SELECT count(*) FROM enrollment n WHERE n.photographer_id = f.photographer_id) AS events_enrolled
FROM photographer f
