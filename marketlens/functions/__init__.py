"""Schemas, exact decimal arithmetic and domain expressions."""
