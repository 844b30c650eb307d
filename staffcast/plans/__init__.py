"""End-to-end jobs: each reads the input tables from a folder given by the
caller and returns the result as a DataFrame."""
