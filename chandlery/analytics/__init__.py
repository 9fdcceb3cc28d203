"""Read-only analytical queries over candles, markets and the feed."""
