"""Publish a completed crawl and its monthly derived tables."""
