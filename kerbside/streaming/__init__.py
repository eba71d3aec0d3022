"""Change feeds of the order tables and the incremental weather-and-sales refresh."""
