"""DataFrame transformations that perform no I/O and can be chained with ``transform``."""
