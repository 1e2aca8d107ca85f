"""Data quality checks for exports before loading and for the warehouse table after loading."""
