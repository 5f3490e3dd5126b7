"""Named queries (each a function of a session and a table folder) and path-to-path jobs."""
