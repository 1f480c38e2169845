"""Structured Streaming loads of the failure log and the equipment dimension."""
