-- Packets that have a time and a sender.
SELECT * FROM clean_packets WHERE ts_sec IS NOT NULL AND sourcemac IS NOT NULL
