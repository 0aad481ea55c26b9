"""Column-level helpers: strict JSON decoding and tick time handling."""
