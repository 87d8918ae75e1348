WITH f AS (
  SELECT *, strip_accents(lower(rtrim(email))) AS k,
         (first_name IS NULL OR last_name IS NULL OR email IS NULL) AS missing
  FROM registration WHERE role = 'fotografo'
), t AS (
  SELECT f.*, coalesce(f.k IN (SELECT strip_accents(lower(rtrim(email))) FROM photographer), false) AS taken FROM f
), c AS (
  SELECT k, min(seq) AS first FROM t WHERE NOT missing AND NOT taken GROUP BY k
), s AS (
  SELECT t.seq,
         CASE WHEN missing THEN 'missing_field'
              WHEN taken OR t.seq <> c.first THEN 'duplicate'
              ELSE 'ok' END AS status
  FROM t LEFT JOIN c ON c.k = t.k
)
SELECT seq, status,
       CASE WHEN status = 'ok' THEN (SELECT coalesce(max(photographer_id), 0) FROM photographer)
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS photographer_id
FROM s
