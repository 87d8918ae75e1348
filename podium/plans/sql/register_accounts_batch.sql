WITH f AS (
  SELECT *, strip_accents(lower(rtrim(email))) AS k,
         (first_name IS NULL OR first_name = '' OR last_name IS NULL OR last_name = ''
          OR email IS NULL OR email = '' OR role IS NULL OR role = '') AS missing,
         coalesce(role IN ('cliente', 'fotografo'), false) AS valid_role
  FROM registration
), stored AS (
  SELECT strip_accents(lower(rtrim(email))) AS k FROM client
  UNION SELECT strip_accents(lower(rtrim(email))) FROM photographer
), t AS (
  SELECT f.*, coalesce(f.k IN (SELECT k FROM stored WHERE k IS NOT NULL), false) AS taken FROM f
), c AS (
  SELECT k, min(seq) AS first FROM t WHERE NOT missing AND NOT taken AND valid_role GROUP BY k
), s AS (
  SELECT t.seq, t.role AS form_role,
         CASE WHEN missing THEN 'missing_field'
              WHEN taken THEN 'duplicate'
              WHEN c.first IS NOT NULL AND t.seq > c.first THEN 'duplicate'
              WHEN NOT valid_role THEN 'invalid_role'
              ELSE 'ok' END AS status
  FROM t LEFT JOIN c ON c.k = t.k
)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN CASE form_role WHEN 'cliente' THEN 'client' ELSE 'photographer' END END AS role,
       CASE WHEN status = 'ok' THEN
            CASE form_role WHEN 'cliente' THEN (SELECT coalesce(max(client_id), 0) FROM client)
                 ELSE (SELECT coalesce(max(photographer_id), 0) FROM photographer) END
            + row_number() OVER (PARTITION BY status = 'ok', form_role ORDER BY seq) END AS account_id
FROM s
