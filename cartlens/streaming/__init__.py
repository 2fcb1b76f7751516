"""Structured Streaming jobs over the grocery and invoice feeds."""
