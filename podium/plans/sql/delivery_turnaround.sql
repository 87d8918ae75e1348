WITH first AS (
  SELECT purchase_id, min(photo_date) AS first_photo FROM delivered_photo
  WHERE purchase_id IS NOT NULL AND photo_date IS NOT NULL GROUP BY purchase_id
)
SELECT k.photographer_id, count(*) AS delivered_sales,
       avg(datediff('day', e.end_date, f.first_photo)) AS avg_days,
       CAST(max(datediff('day', e.end_date, f.first_photo)) AS INTEGER) AS max_days
FROM purchase p
JOIN photo_package k ON k.package_id = p.package_id
JOIN first f ON f.purchase_id = p.purchase_id
JOIN sport_event e ON e.event_id = p.event_id
WHERE e.end_date IS NOT NULL
GROUP BY k.photographer_id
