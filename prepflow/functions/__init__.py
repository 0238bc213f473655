"""Column expressions: audit-event parsing and rules, reading-text parsers and derived features."""
