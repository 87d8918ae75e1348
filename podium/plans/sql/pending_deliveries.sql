SELECT k.photographer_id, count(*) AS pending, count(DISTINCT p.client_id) AS clients, min(e.end_date) AS oldest_end
FROM purchase p
JOIN photo_package k ON k.package_id = p.package_id
JOIN sport_event e ON e.event_id = p.event_id
WHERE p.delivered IS NOT TRUE AND e.end_date < DATE '{as_of}'
GROUP BY 1
