"""plans of the likeness package."""
