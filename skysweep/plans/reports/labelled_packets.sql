SELECT capture_id, seq, ts_sec, sourcemac, signal, ssid, band, channel, label FROM labelled
