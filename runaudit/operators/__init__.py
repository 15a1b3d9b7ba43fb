"""DataFrame transformations. They do not read tables by name or write tables."""
