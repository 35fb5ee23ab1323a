"""Structured Streaming jobs over the landing feeds of carts and raw payload lines."""
