"""Metrics for the market, price and feature pages. All respect the filters set on the `Star`."""
