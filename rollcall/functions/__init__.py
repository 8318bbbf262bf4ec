"""Column expressions: calendar arithmetic and printable labels."""
