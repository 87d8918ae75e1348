SELECT p.client_id, p.purchase_id, p.event_id, e.name AS event_name, e.venue,
       coalesce(s.name, 'Sin deporte') AS sport_name,
       f.first_name || ' ' || f.last_name AS photographer_name,
       k.name AS package_name, p.delivered
FROM purchase p
JOIN sport_event e ON e.event_id = p.event_id
JOIN photo_package k ON k.package_id = p.package_id
JOIN photographer f ON f.photographer_id = k.photographer_id
LEFT JOIN sport s ON s.sport_id = e.sport_id
WHERE p.client_id IS NOT NULL
