"""DataFrame transformations that work on all tickers at once."""
