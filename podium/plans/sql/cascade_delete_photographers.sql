WITH gone AS (
  SELECT photographer_id FROM photographer
  WHERE strip_accents(lower(rtrim(email))) IN (SELECT strip_accents(lower(rtrim(email))) FROM client)
), gone_packages AS (
  SELECT package_id FROM photo_package WHERE photographer_id IN (SELECT photographer_id FROM gone)
)
SELECT 'photographer' AS table_name, (SELECT count(*) FROM gone) AS removed, 0 AS cleared
UNION ALL SELECT 'photo_package', (SELECT count(*) FROM gone_packages), 0
UNION ALL SELECT 'enrollment', (SELECT count(*) FROM enrollment WHERE photographer_id IN (SELECT photographer_id FROM gone)), 0
UNION ALL SELECT 'purchase', 0, (SELECT count(*) FROM purchase WHERE package_id IN (SELECT package_id FROM gone_packages))
UNION ALL SELECT 'delivered_photo', 0, (SELECT count(*) FROM delivered_photo WHERE photographer_id IN (SELECT photographer_id FROM gone))
UNION ALL SELECT 'portfolio_photo', 0, (SELECT count(*) FROM portfolio_photo WHERE photographer_id IN (SELECT photographer_id FROM gone))
