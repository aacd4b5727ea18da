"""Column functions: money, text and dates."""
