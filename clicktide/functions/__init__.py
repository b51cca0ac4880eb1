"""Column expressions for timestamp arithmetic, URLs, payload parsing and report formatting."""
