"""End-to-end jobs: each composes operators into one named result table."""
