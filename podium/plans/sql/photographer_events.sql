SELECT n.photographer_id, e.event_id, e.name, e.sport_id, e.start_date, e.end_date, e.venue, e.organizer
FROM enrollment n JOIN sport_event e ON e.event_id = n.event_id
