"""Network planning recommendations for a site's registered access points."""
