"""End-to-end jobs. Each reads the tables of a data folder and returns a DataFrame."""
