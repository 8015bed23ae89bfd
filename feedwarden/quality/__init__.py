"""Data quality checks and the quality gate that enforces them before a table is published."""
