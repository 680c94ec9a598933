"""The model interface for scoring jobs, and models built from stored weights."""
