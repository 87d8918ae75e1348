WITH carts AS (SELECT DISTINCT ON (seq) * FROM purchase_request ORDER BY seq),
named AS (
  SELECT photographer_id,
         concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS full_name
  FROM photographer
)
SELECT c.seq, c.package_id, c.photographer_id,
       CASE WHEN k.name IS NOT NULL AND k.name <> '' THEN k.name ELSE c.package_name END AS package_name,
       CASE WHEN k.price IS NOT NULL THEN k.price ELSE c.package_price END AS package_price,
       CASE WHEN f.full_name IS NOT NULL AND f.full_name <> '' THEN f.full_name ELSE c.photographer_name END AS photographer_name,
       CASE WHEN k.price IS NOT NULL THEN k.price ELSE c.package_price END AS total
FROM carts c
LEFT JOIN photo_package k ON c.package_id IS NOT NULL AND c.package_id <> 0 AND k.package_id = c.package_id
LEFT JOIN named f ON c.photographer_id IS NOT NULL AND c.photographer_id <> 0 AND f.photographer_id = c.photographer_id
