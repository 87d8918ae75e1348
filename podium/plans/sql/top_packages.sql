WITH per_package AS (
  SELECT k.package_id, k.photographer_id, k.name, count(*) AS sales,
         CAST(sum(k.price) AS DECIMAL(20,2)) AS revenue
  FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
  GROUP BY k.package_id, k.photographer_id, k.name
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY photographer_id
                                    ORDER BY sales DESC, revenue DESC NULLS LAST, package_id) AS INTEGER) AS rank
  FROM per_package
)
SELECT photographer_id, package_id, name, sales, revenue, rank FROM ranked WHERE rank <= {k}
