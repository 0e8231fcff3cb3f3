"""Table sources and sinks: CSV deliveries, Parquet exports and warehouse layers."""
