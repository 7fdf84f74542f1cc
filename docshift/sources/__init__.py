"""Reading collections, writing tables, id maps and stored files."""
