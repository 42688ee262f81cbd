"""DataFrame transformations for each step of a load, applied to all symbols at once."""
