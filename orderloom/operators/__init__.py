"""DataFrame-to-DataFrame transformations. Nothing in this package modifies a warehouse table."""
