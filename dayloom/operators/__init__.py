"""Reusable DataFrame transformations. They contain no study-specific logic and write no outputs."""
