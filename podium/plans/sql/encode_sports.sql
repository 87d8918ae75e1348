SELECT photographer_id, specialty,
       CAST(CASE lower(regexp_replace(specialty, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
         WHEN 'natación' THEN 0 WHEN 'natacion' THEN 0
         WHEN 'atletismo' THEN 1
         WHEN 'triatlón' THEN 2 WHEN 'triatlon' THEN 2
       END AS TINYINT) AS sport_id
FROM photographer
