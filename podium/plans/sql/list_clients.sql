SELECT client_id, first_name, last_name, email FROM client
