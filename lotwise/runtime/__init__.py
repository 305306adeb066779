"""Shared Spark runtime utilities: session setup, file access, scratch space and size limits."""
