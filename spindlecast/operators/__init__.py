"""DataFrame transformations and the functions that fit their parameters. Operators never take file paths."""
