"""I/O for typed tables, point files, text streams and stored job tables."""
