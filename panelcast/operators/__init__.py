"""DataFrame-to-DataFrame transformations that depend on columns, not on specific tables."""
