SELECT f.photographer_id,
       (SELECT count(*) FROM delivered_photo d WHERE d.photographer_id = f.photographer_id) AS photos_stored
FROM photographer f
