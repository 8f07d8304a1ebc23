"""Reading and storing data: input tables, CSV exports, scratch space and the warehouse."""
