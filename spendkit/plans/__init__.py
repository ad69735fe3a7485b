"""End-to-end jobs over a folder of stored tables: each reads its inputs and returns a DataFrame."""
