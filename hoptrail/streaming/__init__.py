"""Structured Streaming stages, and the live monitors built from them."""
