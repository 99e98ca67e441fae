"""Spark jobs that load, update, protect and analyse an online shop's database."""

from tillworks.session import build_session
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.shop import Shop
from tillworks.sources.store import Store

__all__ = ["Shop", "Store", "build_session", "scratch_scope"]
