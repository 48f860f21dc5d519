"""Data sources and sinks: input tables, the web service, the landing zone, a database and the warehouse."""
