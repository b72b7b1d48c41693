"""Data sources and sinks: input tables, media stores and the warehouse."""
