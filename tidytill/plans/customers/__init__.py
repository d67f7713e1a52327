"""Customer analysis of cleaned orders: value, segments, retention and demographics."""
