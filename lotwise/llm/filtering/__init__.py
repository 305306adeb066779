"""Text filtering: main content extraction from web pages and document quality filtering."""
