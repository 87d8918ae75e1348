SELECT event_id, name, sport_id, start_date, end_date, venue, organizer FROM sport_event
