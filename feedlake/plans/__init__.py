"""The queries and batch jobs: each function turns input frames into one result."""
