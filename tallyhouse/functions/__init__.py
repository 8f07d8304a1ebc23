"""Column expressions for sales rules, dates and monetary amounts."""
