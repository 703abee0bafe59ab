"""Channel usage and signal propagation analysis."""
