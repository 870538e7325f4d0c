"""Data quality checks for staged crawls, field data and published reports, and the gate that enforces them."""
