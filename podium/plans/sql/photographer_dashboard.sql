SELECT f.photographer_id,
       CAST(coalesce((SELECT sum(k.price) FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
                      WHERE k.photographer_id = f.photographer_id), 0) AS DECIMAL(20,2)) AS total_revenue,
       (SELECT count(DISTINCT p.client_id) FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
        WHERE k.photographer_id = f.photographer_id) AS clients_served,
       (SELECT count(*) FROM enrollment n JOIN sport_event e ON e.event_id = n.event_id
        WHERE n.photographer_id = f.photographer_id AND e.start_date < DATE '{as_of}') AS events_covered,
       (SELECT count(*) FROM delivered_photo d WHERE d.photographer_id = f.photographer_id) AS photos_stored,
       (SELECT count(*) FROM enrollment n WHERE n.photographer_id = f.photographer_id) AS events_enrolled
FROM photographer f
