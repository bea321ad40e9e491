"""DataFrame transformations that make up the extraction pipeline."""
