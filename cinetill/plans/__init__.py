"""Reusable DataFrame transformations that keep tasks balanced under key skew."""
