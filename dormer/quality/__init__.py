"""Data quality tests and profiling for the bronze, silver and gold layers."""
