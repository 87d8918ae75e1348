SELECT n.event_id, p.photographer_id, p.first_name, p.last_name, p.email, p.phone, p.photo_path,
       CAST(row_number() OVER (
         PARTITION BY n.event_id
         ORDER BY strip_accents(lower(rtrim(p.first_name))) NULLS FIRST,
                  strip_accents(lower(rtrim(p.last_name))) NULLS FIRST,
                  p.photographer_id) AS INTEGER) AS position
FROM enrollment n JOIN photographer p ON p.photographer_id = n.photographer_id
