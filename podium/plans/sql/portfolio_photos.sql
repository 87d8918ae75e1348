SELECT photo_id, photographer_id, path, '/' || path AS url FROM portfolio_photo
