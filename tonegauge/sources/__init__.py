"""Table schemas, readers, writers and the shared working directory."""
