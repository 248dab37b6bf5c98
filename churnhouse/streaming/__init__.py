"""Structured Streaming loads of the invoice feed."""
