WITH per_client AS (
  SELECT k.photographer_id, p.client_id, count(DISTINCT p.event_id) AS events
  FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
  WHERE p.client_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT f.photographer_id,
       (SELECT count(*) FROM per_client c WHERE c.photographer_id = f.photographer_id) AS clients,
       (SELECT count(*) FROM per_client c WHERE c.photographer_id = f.photographer_id AND c.events >= 2) AS repeat_clients
FROM photographer f
