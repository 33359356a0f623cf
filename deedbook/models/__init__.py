"""Price index, valuation, classification and forecasting models fitted to the sales data."""
