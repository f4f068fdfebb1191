"""End-to-end jobs: read their inputs, run operators, write or return results."""
