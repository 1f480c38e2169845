"""Layer loads and named jobs over a folder of input tables."""
