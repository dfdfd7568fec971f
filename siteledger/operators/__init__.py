"""DataFrame transformations by subject area. ``queries`` runs each on a directory of raw inputs."""
