"""Data sources and sinks: input tables, stored tables, exports and scratch space."""
