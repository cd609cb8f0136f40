"""Table operators built from DataFrame transformations."""
