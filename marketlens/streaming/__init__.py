"""Structured Streaming jobs over arriving orders, items, payments and reviews."""
