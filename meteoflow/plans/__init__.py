"""Jobs: each reads the tables under a warehouse folder and returns a frame."""
