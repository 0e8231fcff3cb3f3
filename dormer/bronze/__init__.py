"""Bronze layer: delivered lines as received, and the same rows with typed numeric columns."""
