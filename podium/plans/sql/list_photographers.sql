SELECT photographer_id, first_name, last_name, email, phone, photo_path FROM photographer
