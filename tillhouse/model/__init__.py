"""The data model: cleaned invoice lines (silver), the star schema (gold), dimension history and data quality checks."""
