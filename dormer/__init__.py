"""Dormer: a property-listing warehouse on Apache Spark.

Incoming CSV files are ingested into a bronze layer, cleaned into a silver table and published as a
gold star schema, with data quality tests, dashboard metrics and market analyses on top.
"""

__version__ = "0.1.0"
