"""Pipelines that span multiple layers: the warehouse rebuild and the daily run."""
