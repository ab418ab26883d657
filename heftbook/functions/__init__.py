"""Column expressions for event times, prices, volumes and CSV lines."""
