"""Core models that transform raw census rows and loans into the scored opportunity mart."""
