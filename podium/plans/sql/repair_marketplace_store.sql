WITH c AS (
  SELECT client_id, min(client_id) OVER (PARTITION BY coalesce(strip_accents(lower(rtrim(email))), 'without email ' || client_id)) AS kept FROM client
), f AS (
  SELECT photographer_id, min(photographer_id) OVER (PARTITION BY coalesce(strip_accents(lower(rtrim(email))), 'without email ' || photographer_id)) AS kept FROM photographer
), k AS (
  SELECT p.* REPLACE (coalesce(f.kept, p.photographer_id) AS photographer_id) FROM photo_package p LEFT JOIN (SELECT DISTINCT * FROM f) f USING (photographer_id)
  WHERE p.photographer_id IS NULL OR f.kept IS NOT NULL
), n AS (
  SELECT DISTINCT e.event_id, coalesce(f.kept, e.photographer_id) AS photographer_id FROM enrollment e LEFT JOIN (SELECT DISTINCT * FROM f) f USING (photographer_id)
  WHERE (e.photographer_id IS NULL OR f.kept IS NOT NULL) AND (e.event_id IS NULL OR e.event_id IN (SELECT event_id FROM sport_event))
), p AS (
  SELECT p.* REPLACE (
    (SELECT min(k.package_id) FROM k WHERE k.package_id = p.package_id) AS package_id,
    (SELECT min(c.kept) FROM c WHERE c.client_id = p.client_id) AS client_id,
    (SELECT min(v.event_id) FROM sport_event v WHERE v.event_id = p.event_id) AS event_id)
  FROM purchase p
), d AS (
  SELECT d.* REPLACE (
    (SELECT min(p.purchase_id) FROM purchase p WHERE p.purchase_id = d.purchase_id) AS purchase_id,
    (SELECT min(f.kept) FROM f WHERE f.photographer_id = d.photographer_id) AS photographer_id)
  FROM delivered_photo d
), o AS (
  SELECT o.* REPLACE ((SELECT min(f.kept) FROM f WHERE f.photographer_id = o.photographer_id) AS photographer_id) FROM portfolio_photo o
)
SELECT 'client' AS table_name, (SELECT count(*) FROM client) AS rows_before, (SELECT count(*) FROM c WHERE client_id = kept) AS rows_after, 0 AS rows_changed
UNION ALL SELECT 'photographer', (SELECT count(*) FROM photographer), (SELECT count(*) FROM f WHERE photographer_id = kept), 0
UNION ALL SELECT 'photo_package', (SELECT count(*) FROM photo_package), (SELECT count(*) FROM k),
  (SELECT count(*) FROM k WHERE k::VARCHAR NOT IN (SELECT b::VARCHAR FROM photo_package b))
UNION ALL SELECT 'enrollment', (SELECT count(*) FROM enrollment), (SELECT count(*) FROM n),
  (SELECT count(*) FROM n WHERE n::VARCHAR NOT IN (SELECT b::VARCHAR FROM enrollment b))
UNION ALL SELECT 'purchase', (SELECT count(*) FROM purchase), (SELECT count(*) FROM p),
  (SELECT count(*) FROM p WHERE p::VARCHAR NOT IN (SELECT b::VARCHAR FROM purchase b))
UNION ALL SELECT 'delivered_photo', (SELECT count(*) FROM delivered_photo), (SELECT count(*) FROM d),
  (SELECT count(*) FROM d WHERE d::VARCHAR NOT IN (SELECT b::VARCHAR FROM delivered_photo b))
UNION ALL SELECT 'portfolio_photo', (SELECT count(*) FROM portfolio_photo), (SELECT count(*) FROM o),
  (SELECT count(*) FROM o WHERE o::VARCHAR NOT IN (SELECT b::VARCHAR FROM portfolio_photo b))
