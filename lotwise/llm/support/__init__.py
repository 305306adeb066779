"""Shared utilities for text operators: Arrow kernels, hashing, sharding and intermediate tables."""
