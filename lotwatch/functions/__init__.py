"""Column expressions: numbers, text, strict parsing and geometry."""
