"""Silver and Gold table definitions, written as pure DataFrame transformations."""
