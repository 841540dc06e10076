"""Reading and writing: input tables, JSON-lines files, message streams and the snapshot history."""
