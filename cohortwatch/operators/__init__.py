"""DataFrame transformations. They take no storage paths and can be chained with ``DataFrame.transform``."""
