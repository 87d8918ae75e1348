SELECT photographer_id,
       CASE WHEN photo_path IS NULL OR photo_path = '' THEN '../../Assets/IMG/fondo.jpg'
            WHEN starts_with(photo_path, 'http') THEN photo_path
            WHEN starts_with(photo_path, '/') THEN '{base}' || photo_path
            ELSE '{base}' || '/' || photo_path END AS photo_url
FROM photographer
