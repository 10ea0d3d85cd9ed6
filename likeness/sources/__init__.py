"""sources of the likeness package."""
