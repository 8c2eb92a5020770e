"""Reusable DataFrame operators: ranking metrics and comparison statistics."""
