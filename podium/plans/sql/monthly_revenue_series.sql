WITH monthly AS (
  SELECT k.photographer_id, year(p.purchase_date) AS year, month(p.purchase_date) AS month,
         sum(k.price) AS total
  FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
  GROUP BY 1, 2, 3
), latest AS (
  SELECT photographer_id, coalesce(month, 1) AS month,
         arg_max_null(total, coalesce(year, -2147483648)) AS value
  FROM monthly GROUP BY 1, 2
)
SELECT f.photographer_id, CAST(m.month AS INTEGER) AS month,
       CAST(coalesce(l.value, 0) AS DECIMAL(20,2)) AS value
FROM photographer f
CROSS JOIN range(1, 13) m(month)
LEFT JOIN latest l ON l.photographer_id = f.photographer_id AND l.month = m.month
