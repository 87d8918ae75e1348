WITH sold AS (
  SELECT coalesce(strftime(p.purchase_date, '%Y-%m'), 'undated') AS period, p.client_id, k.photographer_id, coalesce(k.price, 0) AS price
  FROM purchase p LEFT JOIN photo_package k ON k.package_id = p.package_id
), held AS (
  SELECT coalesce(strftime(end_date, '%Y-%m'), 'undated') AS period FROM sport_event
), sent AS (
  SELECT coalesce(strftime(photo_date, '%Y-%m'), 'undated') AS period FROM delivered_photo
), periods AS (
  SELECT period FROM sold UNION SELECT period FROM held UNION SELECT period FROM sent UNION SELECT 'total'
)
SELECT q.period,
       (SELECT count(*) FROM sold s WHERE q.period IN (s.period, 'total')) AS purchases,
       CAST((SELECT coalesce(sum(price), 0) FROM sold s WHERE q.period IN (s.period, 'total')) AS DECIMAL(20, 2)) AS revenue,
       (SELECT count(DISTINCT client_id) FROM sold s WHERE q.period IN (s.period, 'total')) AS active_clients,
       (SELECT count(DISTINCT photographer_id) FROM sold s WHERE q.period IN (s.period, 'total')) AS active_photographers,
       (SELECT count(*) FROM held h WHERE q.period IN (h.period, 'total')) AS events,
       (SELECT count(*) FROM sent d WHERE q.period IN (d.period, 'total')) AS photos
FROM periods q
