"""Convert text to token ids, training sequences and token files."""
