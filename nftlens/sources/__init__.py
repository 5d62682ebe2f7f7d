"""Reading and writing tables, and parsing landed API responses."""
