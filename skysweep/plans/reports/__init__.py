"""The survey report and its underlying tables."""
