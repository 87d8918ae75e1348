"""DataFrame operators over a `Tables` bundle."""
