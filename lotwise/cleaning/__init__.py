"""Cleaning of raw lots into one valid record per sale id, and upsert rules for later releases."""
