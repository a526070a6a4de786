"""Read raw extracts and write job outputs."""
