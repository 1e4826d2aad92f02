"""Idempotent writers that can be retried after a failure without losing or duplicating rows."""
