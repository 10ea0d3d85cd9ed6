"""operators of the likeness package."""
