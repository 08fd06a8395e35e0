"""Column expressions for partition paths, text, timestamps and links."""
