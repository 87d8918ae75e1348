SELECT k.photographer_id, p.first_name, p.last_name, p.email, p.phone, p.specialty, p.experience,
       p.about, p.photo_path, p.photographer_id IS NOT NULL AS found
FROM (SELECT DISTINCT photographer_id FROM delivered_photo WHERE photographer_id IS NOT NULL) k
LEFT JOIN photographer p ON p.photographer_id = k.photographer_id
