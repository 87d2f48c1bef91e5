"""Statistical models, fitted by aggregations and joins over all rows."""
