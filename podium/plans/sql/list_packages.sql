SELECT package_id, photographer_id, name, price, coverage, description FROM photo_package
