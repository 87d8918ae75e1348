WITH named AS (
  SELECT DISTINCT k.photographer_id, p.event_id, p.purchase_id, p.client_id,
         trim(regexp_replace(strip_accents(lower(part)), '[\s\x{0B}\p{Z}]+', ' ', 'g')) AS race
  FROM purchase p
  JOIN photo_package k ON k.package_id = p.package_id
  JOIN photographer f ON f.photographer_id = k.photographer_id
  JOIN client c ON c.client_id = p.client_id,
  unnest(string_split(p.races, ',')) AS u(part)
  WHERE EXISTS (SELECT 1 FROM enrollment n WHERE n.event_id = p.event_id AND n.photographer_id = k.photographer_id)
)
SELECT photographer_id, event_id, race, count(*) AS purchases,
       CAST(row_number() OVER (PARTITION BY photographer_id, event_id ORDER BY count(*) DESC, race) AS INTEGER) AS position
FROM named WHERE race <> '' GROUP BY photographer_id, event_id, race
