"""DataFrame transforms that compose with ``DataFrame.transform``."""
