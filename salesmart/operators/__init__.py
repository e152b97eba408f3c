"""DataFrame -> DataFrame transforms of the mart."""
