"""Readers of the landing data: tables, JSON bodies, landing folders and the market API."""
