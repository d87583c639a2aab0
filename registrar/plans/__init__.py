"""Complete jobs: each reads a folder of exports and returns its answer."""
