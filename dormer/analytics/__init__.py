"""Market analytics: price history, relistings, outliers, a price index and approximate counts."""
