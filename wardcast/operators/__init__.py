"""DataFrame transformations. Storage paths and writes are handled by the jobs."""
