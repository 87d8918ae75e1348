SELECT e.event_id,
       (SELECT count(*) FROM enrollment n WHERE n.event_id = e.event_id) AS photographers,
       (SELECT count(*) FROM purchase p WHERE p.event_id = e.event_id) AS purchases,
       (SELECT count(DISTINCT p.client_id) FROM purchase p WHERE p.event_id = e.event_id) AS buyers,
       CAST(coalesce((SELECT sum(k.price) FROM purchase p JOIN photo_package k ON k.package_id = p.package_id
                      WHERE p.event_id = e.event_id), 0) AS DECIMAL(20,2)) AS revenue,
       (SELECT count(*) FROM delivered_photo d JOIN purchase p ON p.purchase_id = d.purchase_id
        WHERE p.event_id = e.event_id) AS photos
FROM sport_event e
