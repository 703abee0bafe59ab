"""Signal coverage map jobs."""
