"""Column expressions for amounts, dates, references and free text."""
