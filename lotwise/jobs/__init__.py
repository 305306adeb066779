"""Batch jobs. Each runs one pipeline step and writes its output."""
