"""Models fitted on transactions: peer groups, scores and forecasts."""
