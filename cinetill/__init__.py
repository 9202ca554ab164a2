"""Cinetill: Spark data pipelines for an online movie shop."""

from cinetill.session import build_session
from cinetill.sources.store import load_tables

__all__ = ["build_session", "load_tables"]
