"""Column expressions: text, numbers, dates, JSON and cell encodings."""
