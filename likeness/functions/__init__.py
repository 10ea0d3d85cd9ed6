"""functions of the likeness package."""
