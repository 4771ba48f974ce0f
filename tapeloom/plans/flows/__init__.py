"""Jobs that process foreign investor flows for individual stocks."""
