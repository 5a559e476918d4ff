"""End-to-end jobs: each reads the input tables under a folder and returns a result."""
