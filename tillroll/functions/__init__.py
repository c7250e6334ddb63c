"""Column functions: dates, money and event JSON."""
