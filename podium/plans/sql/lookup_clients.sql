SELECT k.client_id, c.first_name, c.last_name, c.email, c.client_id IS NOT NULL AS found
FROM (SELECT DISTINCT client_id FROM purchase WHERE client_id IS NOT NULL) k
LEFT JOIN client c ON c.client_id = k.client_id
