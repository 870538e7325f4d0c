"""Streaming jobs that keep tables up to date while a crawl is running."""
