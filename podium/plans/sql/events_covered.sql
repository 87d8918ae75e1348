SELECT f.photographer_id,
       (SELECT count(*) FROM enrollment n JOIN sport_event e ON e.event_id = n.event_id
        WHERE n.photographer_id = f.photographer_id AND e.start_date < DATE '{as_of}') AS events_covered
FROM photographer f
