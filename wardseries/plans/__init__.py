"""End-to-end jobs over the stored tables, each returning a lazy DataFrame."""
