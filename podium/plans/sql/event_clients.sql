SELECT p.event_id, c.client_id, c.first_name, c.last_name, c.email, c.phone
FROM purchase p JOIN client c ON c.client_id = p.client_id
WHERE p.event_id IS NOT NULL
