SELECT * FROM capture_originals
