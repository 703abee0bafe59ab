"""Domain model shared by all jobs: valid packets, samples, SSIDs, fixes and site registries."""
