"""Table readers with declared schemas, and sinks."""
