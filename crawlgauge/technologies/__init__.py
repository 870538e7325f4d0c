"""The technology report: adoption of each technology, and lab and field metrics for the sites that use it."""
