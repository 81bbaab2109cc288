"""DataFrame transformations for the dimensional model. This package does not write tables."""
