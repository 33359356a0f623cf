"""Reusable column expressions and related constants."""
