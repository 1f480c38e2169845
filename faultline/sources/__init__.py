"""Readers for raw files and input tables, sinks, and the layer catalog."""
