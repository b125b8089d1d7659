"""Reports on signals, trades and published tables, as DataFrame transformations."""
