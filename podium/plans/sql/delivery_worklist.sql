SELECT k.photographer_id, p.event_id, p.purchase_id, p.client_id, p.purchase_date, p.delivered,
       c.first_name, c.last_name, c.email, k.name AS package_name,
       f.first_name || ' ' || f.last_name AS photographer_name,
       p.athlete, p.age, p.division, p.team,
       coalesce(p.category, 'No registrada') AS category,
       coalesce(p.races, 'No registradas') AS races,
       CAST(row_number() OVER (
         PARTITION BY k.photographer_id, p.event_id
         ORDER BY p.delivered ASC NULLS FIRST, p.purchase_date ASC NULLS FIRST, p.purchase_id) AS INTEGER) AS position
FROM purchase p
JOIN photo_package k ON k.package_id = p.package_id
JOIN photographer f ON f.photographer_id = k.photographer_id
JOIN client c ON c.client_id = p.client_id
WHERE EXISTS (SELECT 1 FROM enrollment n WHERE n.event_id = p.event_id AND n.photographer_id = k.photographer_id)
