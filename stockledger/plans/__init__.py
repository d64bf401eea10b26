"""Jobs: entry points that take a session and a folder of input tables."""
