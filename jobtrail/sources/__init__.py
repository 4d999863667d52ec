"""Table schemas and readers, stream-entry decoding, and sinks."""
