"""Input tables, input streams and shared scratch storage."""
