"""DataFrame transformations. None reads the system clock; callers pass `as_of` explicitly."""
