"""DataFrame-to-DataFrame transformations. Each can be passed to `DataFrame.transform`."""
