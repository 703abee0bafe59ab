"""GPS fixes, NMEA sentences and geotagging."""
