"""Test suite for hoptrail."""
