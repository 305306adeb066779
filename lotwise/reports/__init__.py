"""Reports on the property market, data quality and prediction errors."""
