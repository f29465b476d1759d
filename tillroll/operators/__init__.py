"""DataFrame -> DataFrame transformations, one module per reporting area."""
