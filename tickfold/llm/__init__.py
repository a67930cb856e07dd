"""Operators for preparing training text: scoring, de-duplication, cleaning and mixing."""
