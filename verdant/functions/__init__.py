"""Column-level helpers: HTML element tables, selectors and field rules."""
