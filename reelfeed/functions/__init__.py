"""Column expressions for numbers, strings, timestamps and JSON messages."""
