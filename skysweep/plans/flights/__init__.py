"""Plans that analyze flight telemetry."""
