"""The gold layer: a fact table of listings and its location, property and date dimensions."""
