"""Data sources and sinks: input tables, landed JSON files and the warehouse."""
