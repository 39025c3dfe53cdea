"""Column expressions: row rules, health scales and landing-text parsers."""
