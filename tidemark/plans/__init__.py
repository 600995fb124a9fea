"""End-to-end jobs: each reads a folder of delivered tables and returns its result."""
