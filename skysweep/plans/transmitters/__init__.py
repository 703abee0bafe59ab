"""Analysis of transmitter identities, locations and network names."""
