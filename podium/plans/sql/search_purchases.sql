WITH history AS (
  SELECT p.client_id, p.purchase_id, p.event_id, e.name AS event_name, e.venue,
         coalesce(s.name, 'Sin deporte') AS sport_name,
         f.first_name || ' ' || f.last_name AS photographer_name,
         k.name AS package_name, p.delivered
  FROM purchase p
  JOIN sport_event e ON e.event_id = p.event_id
  JOIN photo_package k ON k.package_id = p.package_id
  JOIN photographer f ON f.photographer_id = k.photographer_id
  LEFT JOIN sport s ON s.sport_id = e.sport_id
  WHERE p.client_id IS NOT NULL
), term AS (
  SELECT lower(regexp_replace('{term}', '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t
)
SELECT h.* FROM history h, term
WHERE term.t = ''
   OR coalesce(contains(lower(h.event_name), term.t), false)
   OR coalesce(contains(lower(h.sport_name), term.t), false)
   OR coalesce(contains(lower(h.venue), term.t), false)
   OR coalesce(contains(lower(h.photographer_name), term.t), false)
   OR coalesce(contains(lower(h.package_name), term.t), false)
