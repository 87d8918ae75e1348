WITH stored AS (
  SELECT strip_accents(lower(rtrim(email))) AS k FROM client
  UNION SELECT strip_accents(lower(rtrim(email))) FROM photographer
)
SELECT r.email, r.email_key IN (SELECT k FROM stored WHERE k IS NOT NULL) AS taken
FROM (SELECT DISTINCT email, strip_accents(lower(rtrim(email))) AS email_key
      FROM registration WHERE email IS NOT NULL) r
