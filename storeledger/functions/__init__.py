"""Column expressions: tolerant parsers, exact decimal measures and trend labels."""
