"""Column expressions for parsing numbers, text, JSON and feature vectors."""
