WITH carts AS (SELECT DISTINCT ON (seq) * FROM purchase_request ORDER BY seq),
trimmed AS (
  SELECT *, regexp_replace(age, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS age_text
  FROM carts
)
SELECT seq, nullif(athlete, '') AS athlete,
       CASE WHEN regexp_full_match(age_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(age_text AS DOUBLE)) AS INTEGER) END AS age,
       nullif(category, '') AS category, nullif(division, '') AS division, nullif(team, '') AS team,
       nullif(races, '') AS races,
       CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'tarjeta' ELSE payment_method END AS payment_method
FROM trimmed
