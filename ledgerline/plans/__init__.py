"""Jobs over a folder of input tables."""
