WITH term AS (
  SELECT lower(regexp_replace('{term}', '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS t
)
SELECT e.event_id, e.name, e.sport_id, e.start_date, e.end_date, e.venue, e.organizer
FROM sport_event e, term
WHERE e.end_date >= DATE '{as_of}'
  AND (term.t = ''
       OR coalesce(contains(lower(e.name), term.t), false)
       OR coalesce(contains(lower(e.venue), term.t), false)
       OR coalesce(contains(lower(e.organizer), term.t), false))
