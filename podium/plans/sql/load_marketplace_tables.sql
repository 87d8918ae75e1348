SELECT 'client' AS table_name, count(*) AS row_count, 5 AS column_count FROM client
UNION ALL SELECT 'photographer', count(*), 9 FROM photographer
UNION ALL SELECT 'sport', count(*), 2 FROM sport
UNION ALL SELECT 'sport_event', count(*), 7 FROM sport_event
UNION ALL SELECT 'photo_package', count(*), 6 FROM photo_package
UNION ALL SELECT 'enrollment', count(*), 2 FROM enrollment
UNION ALL SELECT 'purchase', count(*), 13 FROM purchase
UNION ALL SELECT 'delivered_photo', count(*), 5 FROM delivered_photo
UNION ALL SELECT 'portfolio_photo', count(*), 3 FROM portfolio_photo
UNION ALL SELECT 'registration', count(*), 7 FROM registration
UNION ALL SELECT 'purchase_request', count(*), 16 FROM purchase_request
UNION ALL SELECT 'photo_upload', count(*), 8 FROM photo_upload
