"""Candle sources and sinks: the feed, input datasets and tables."""
