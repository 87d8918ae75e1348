SELECT k.photographer_id, e.event_id, e.name AS event_name,
       count(DISTINCT p.client_id) AS clients, CAST(sum(k.price) AS DECIMAL(20,2)) AS total
FROM purchase p
JOIN photo_package k ON k.package_id = p.package_id
JOIN sport_event e ON e.event_id = p.event_id
GROUP BY 1, 2, 3
