"""The silver layer: one cleaned row per listing, with missing values and outliers imputed."""
