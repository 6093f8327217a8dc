"""lendkit: a Spark loan portfolio warehouse with reports, dashboards and models."""

from lendkit.session import build_session
from lendkit.sources.warehouse import Warehouse, read_star
from lendkit.star import Book, Rollup, Star

__all__ = ["Book", "Rollup", "Star", "Warehouse", "build_session", "read_star"]
