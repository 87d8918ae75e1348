WITH pk AS (
  SELECT 'client' AS table_name, 'client_id' AS column_name,
         (SELECT count(*) FROM client WHERE client_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM client WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'photographer', 'photographer_id',
         (SELECT count(*) FROM photographer WHERE photographer_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM photographer WHERE photographer_id IS NOT NULL GROUP BY photographer_id HAVING count(*) > 1))
  UNION ALL SELECT 'sport_event', 'event_id',
         (SELECT count(*) FROM sport_event WHERE event_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sport_event WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
  UNION ALL SELECT 'photo_package', 'package_id',
         (SELECT count(*) FROM photo_package WHERE package_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM photo_package WHERE package_id IS NOT NULL GROUP BY package_id HAVING count(*) > 1))
  UNION ALL SELECT 'enrollment', 'event_id,photographer_id',
         (SELECT count(*) FROM enrollment WHERE event_id IS NULL OR photographer_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM enrollment WHERE event_id IS NOT NULL AND photographer_id IS NOT NULL GROUP BY event_id, photographer_id HAVING count(*) > 1))
  UNION ALL SELECT 'purchase', 'purchase_id',
         (SELECT count(*) FROM purchase WHERE purchase_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM purchase WHERE purchase_id IS NOT NULL GROUP BY purchase_id HAVING count(*) > 1))
  UNION ALL SELECT 'delivered_photo', 'photo_id',
         (SELECT count(*) FROM delivered_photo WHERE photo_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM delivered_photo WHERE photo_id IS NOT NULL GROUP BY photo_id HAVING count(*) > 1))
  UNION ALL SELECT 'portfolio_photo', 'photo_id',
         (SELECT count(*) FROM portfolio_photo WHERE photo_id IS NULL)
         + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM portfolio_photo WHERE photo_id IS NOT NULL GROUP BY photo_id HAVING count(*) > 1))
), not_null AS (
  SELECT 'client' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM client
  UNION ALL SELECT 'client', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM client
  UNION ALL SELECT 'client', 'email', count(*) FILTER (WHERE email IS NULL) FROM client
  UNION ALL SELECT 'photographer', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM photographer
  UNION ALL SELECT 'photographer', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM photographer
  UNION ALL SELECT 'photographer', 'email', count(*) FILTER (WHERE email IS NULL) FROM photographer
  UNION ALL SELECT 'photo_package', 'photographer_id', count(*) FILTER (WHERE photographer_id IS NULL) FROM photo_package
  UNION ALL SELECT 'sport_event', 'name', count(*) FILTER (WHERE name IS NULL) FROM sport_event
), uniq AS (
  SELECT 'client' AS table_name, 'email' AS column_name, coalesce(sum(n), 0) AS violations
  FROM (SELECT count(*) AS n FROM client WHERE email IS NOT NULL
        GROUP BY strip_accents(lower(rtrim(email))) HAVING count(*) > 1)
  UNION ALL SELECT 'photographer', 'email', coalesce(sum(n), 0)
  FROM (SELECT count(*) AS n FROM photographer WHERE email IS NOT NULL
        GROUP BY strip_accents(lower(rtrim(email))) HAVING count(*) > 1)
), fk AS (
  SELECT 'photo_package' AS table_name, 'photographer_id' AS column_name, count(*) AS violations FROM photo_package
    WHERE photographer_id IS NOT NULL AND photographer_id NOT IN (SELECT photographer_id FROM photographer)
  UNION ALL SELECT 'enrollment', 'event_id', count(*) FROM enrollment
    WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM sport_event)
  UNION ALL SELECT 'enrollment', 'photographer_id', count(*) FROM enrollment
    WHERE photographer_id IS NOT NULL AND photographer_id NOT IN (SELECT photographer_id FROM photographer)
  UNION ALL SELECT 'purchase', 'package_id', count(*) FROM purchase
    WHERE package_id IS NOT NULL AND package_id NOT IN (SELECT package_id FROM photo_package)
  UNION ALL SELECT 'purchase', 'client_id', count(*) FROM purchase
    WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client)
  UNION ALL SELECT 'purchase', 'event_id', count(*) FROM purchase
    WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM sport_event)
  UNION ALL SELECT 'delivered_photo', 'purchase_id', count(*) FROM delivered_photo
    WHERE purchase_id IS NOT NULL AND purchase_id NOT IN (SELECT purchase_id FROM purchase)
  UNION ALL SELECT 'delivered_photo', 'photographer_id', count(*) FROM delivered_photo
    WHERE photographer_id IS NOT NULL AND photographer_id NOT IN (SELECT photographer_id FROM photographer)
  UNION ALL SELECT 'portfolio_photo', 'photographer_id', count(*) FROM portfolio_photo
    WHERE photographer_id IS NOT NULL AND photographer_id NOT IN (SELECT photographer_id FROM photographer)
), len AS (
  SELECT 'client' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE length(first_name) > 200) AS violations FROM client
  UNION ALL SELECT 'client', 'last_name', count(*) FILTER (WHERE length(last_name) > 200) FROM client
  UNION ALL SELECT 'client', 'email', count(*) FILTER (WHERE length(email) > 150) FROM client
  UNION ALL SELECT 'client', 'phone', count(*) FILTER (WHERE length(phone) > 20) FROM client
  UNION ALL SELECT 'photographer', 'first_name', count(*) FILTER (WHERE length(first_name) > 200) FROM photographer
  UNION ALL SELECT 'photographer', 'last_name', count(*) FILTER (WHERE length(last_name) > 200) FROM photographer
  UNION ALL SELECT 'photographer', 'email', count(*) FILTER (WHERE length(email) > 150) FROM photographer
  UNION ALL SELECT 'photographer', 'phone', count(*) FILTER (WHERE length(phone) > 20) FROM photographer
  UNION ALL SELECT 'photographer', 'specialty', count(*) FILTER (WHERE length(specialty) > 255) FROM photographer
  UNION ALL SELECT 'photographer', 'experience', count(*) FILTER (WHERE length(experience) > 100) FROM photographer
  UNION ALL SELECT 'photographer', 'photo_path', count(*) FILTER (WHERE length(photo_path) > 1000) FROM photographer
  UNION ALL SELECT 'sport_event', 'name', count(*) FILTER (WHERE length(name) > 200) FROM sport_event
  UNION ALL SELECT 'sport_event', 'venue', count(*) FILTER (WHERE length(venue) > 200) FROM sport_event
  UNION ALL SELECT 'sport_event', 'organizer', count(*) FILTER (WHERE length(organizer) > 200) FROM sport_event
  UNION ALL SELECT 'photo_package', 'name', count(*) FILTER (WHERE length(name) > 100) FROM photo_package
  UNION ALL SELECT 'photo_package', 'coverage', count(*) FILTER (WHERE length(coverage) > 500) FROM photo_package
  UNION ALL SELECT 'photo_package', 'description', count(*) FILTER (WHERE length(description) > 1000) FROM photo_package
  UNION ALL SELECT 'purchase', 'athlete', count(*) FILTER (WHERE length(athlete) > 200) FROM purchase
  UNION ALL SELECT 'purchase', 'category', count(*) FILTER (WHERE length(category) > 100) FROM purchase
  UNION ALL SELECT 'purchase', 'division', count(*) FILTER (WHERE length(division) > 50) FROM purchase
  UNION ALL SELECT 'purchase', 'team', count(*) FILTER (WHERE length(team) > 150) FROM purchase
  UNION ALL SELECT 'purchase', 'races', count(*) FILTER (WHERE length(races) > 500) FROM purchase
  UNION ALL SELECT 'purchase', 'payment_method', count(*) FILTER (WHERE length(payment_method) > 100) FROM purchase
  UNION ALL SELECT 'delivered_photo', 'path', count(*) FILTER (WHERE length(path) > 1000) FROM delivered_photo
  UNION ALL SELECT 'portfolio_photo', 'path', count(*) FILTER (WHERE length(path) > 1000) FROM portfolio_photo
)
SELECT table_name, 'primary_key' AS rule, column_name, CAST(violations AS BIGINT) AS violations FROM pk
UNION ALL SELECT table_name, 'not_null', column_name, CAST(violations AS BIGINT) FROM not_null
UNION ALL SELECT table_name, 'unique', column_name, CAST(violations AS BIGINT) FROM uniq
UNION ALL SELECT table_name, 'foreign_key', column_name, CAST(violations AS BIGINT) FROM fk
UNION ALL SELECT table_name, 'length', column_name, CAST(violations AS BIGINT) FROM len
