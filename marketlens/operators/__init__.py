"""DataFrame operators: cleaning, validation, views, reports, mart and slices."""
