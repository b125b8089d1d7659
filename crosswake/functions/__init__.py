"""Column expressions for timestamp arithmetic, calendar fields, keys and JSON documents."""
