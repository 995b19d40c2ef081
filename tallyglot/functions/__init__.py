"""Column expressions for tokenization, file names, report lines, dates and arithmetic."""
