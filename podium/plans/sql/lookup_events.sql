SELECT k.event_id, e.name, e.sport_id, e.start_date, e.end_date, e.venue, e.organizer,
       e.event_id IS NOT NULL AS found
FROM (SELECT DISTINCT event_id FROM purchase WHERE event_id IS NOT NULL) k
LEFT JOIN sport_event e ON e.event_id = k.event_id
