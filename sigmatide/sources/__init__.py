"""Market table readers, raw feed parsers and result writers."""
