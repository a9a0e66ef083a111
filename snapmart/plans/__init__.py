"""Composite jobs: refreshes, backfills and the ready-to-run query catalog."""
