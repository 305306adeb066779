"""Readers and writers for CSV files, stored tables, saved models and JSON documents."""
