"""Structured Streaming jobs over the order-items table: exactly-once staging
and continuously current seller revenue."""
