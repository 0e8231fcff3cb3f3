"""Models that improve on the rule-based cleaning, plus market segmentation.

Every model is trained on the full dataset. Spark reduces the rows to fixed-size aggregates, and any
state that grows with the data stays in tables. Predictions are native column expressions.
"""
