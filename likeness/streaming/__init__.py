"""streaming of the likeness package."""
