"""Data quality reports for the feeds, panels and stored tables."""
