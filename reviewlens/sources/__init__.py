"""Table readers with declared schemas, and table sinks."""
