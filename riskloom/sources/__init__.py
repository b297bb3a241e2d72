"""Data sources and sinks: input tables, delivered files, stored tables and job results."""
