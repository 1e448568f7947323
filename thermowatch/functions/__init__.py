"""Column-level helpers: strict JSON field decoding and text formatting."""
