"""Ready-made jobs, each a function of a session and a table folder."""
