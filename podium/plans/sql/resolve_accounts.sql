WITH accounts AS (
  SELECT strip_accents(lower(rtrim(email))) AS k, 'client' AS role, 0 AS rank, client_id AS account_id FROM client
  UNION ALL
  SELECT strip_accents(lower(rtrim(email))), 'photographer', 1, photographer_id FROM photographer
), best AS (
  SELECT k, arg_min(role, (rank, account_id)) AS role, arg_min(account_id, (rank, account_id)) AS account_id
  FROM accounts GROUP BY k
)
SELECT r.email, b.role, b.account_id
FROM (SELECT DISTINCT email FROM registration WHERE email IS NOT NULL) r
LEFT JOIN best b ON b.k = strip_accents(lower(rtrim(r.email)))
