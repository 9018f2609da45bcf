"""Column expressions: timestamp text parsing, date keys, calendar parts and
month indexes."""
