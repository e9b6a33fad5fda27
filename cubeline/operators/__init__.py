"""DataFrame-to-DataFrame operators of the cube build and its queries."""
