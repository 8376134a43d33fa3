"""DataFrame -> DataFrame transformations of the platform."""
