SELECT photo_id, path FROM portfolio_photo WHERE photographer_id IS NULL
