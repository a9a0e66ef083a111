"""Market-snapshot analytics on Spark: land, clean, publish and check crypto market data."""
