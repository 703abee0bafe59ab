-- Samples of the captures that have a site.
SELECT * FROM samples JOIN captures USING (capture_id) WHERE site_id IS NOT NULL
