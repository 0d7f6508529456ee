"""DataFrame operators of the raw layer."""
