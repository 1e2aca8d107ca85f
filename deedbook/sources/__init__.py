"""Sources and sinks for sales data: CSV deliveries, Parquet tables, the warehouse and a database."""
