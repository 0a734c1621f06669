"""DataFrame -> DataFrame operators; sources and sinks live elsewhere."""
