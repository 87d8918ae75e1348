SELECT k.photographer_id, year(p.purchase_date) AS year, month(p.purchase_date) AS month,
       CAST(sum(k.price) AS DECIMAL(20,2)) AS total
FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
GROUP BY 1, 2, 3
