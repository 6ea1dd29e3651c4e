"""End-to-end jobs: named tables in, named results out."""
