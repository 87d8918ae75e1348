SELECT k.photographer_id, year(d.photo_date) AS year, month(d.photo_date) AS month,
       CAST(sum(k.price) AS DECIMAL(20,2)) AS total
FROM purchase p
JOIN photo_package k ON k.package_id = p.package_id
JOIN delivered_photo d ON d.purchase_id = p.purchase_id
GROUP BY 1, 2, 3
