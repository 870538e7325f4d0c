"""Backfill the report tables from the legacy report files that predate them."""
