"""Reusable DataFrame operators for cleaning, matching, and skew-tolerant windows and joins."""
