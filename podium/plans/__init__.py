"""Jobs over a store folder: reports, maintenance and SQL functions."""
