"""Column expressions for 2D geometry, deterministic random values and line parsing."""
