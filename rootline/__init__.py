"""Rootline: resolve and maintain hierarchies on Spark.

This module exports the main entry points. See ``rootline.operators`` for the remaining DataFrame
transformations, and ``rootline.jobs`` and ``rootline.streaming`` for the jobs built on them.
"""

from rootline.functions.ids import ROOT, UNDEFINED
from rootline.jobs.maintenance import StoredHierarchy
from rootline.operators.changelog import EdgeHistory
from rootline.operators.lineage import resolve_edges, resolve_lineage
from rootline.session import build_session
from rootline.sinks.releases import latest_release
from rootline.sinks.store import Store

__all__ = [
    "ROOT",
    "UNDEFINED",
    "EdgeHistory",
    "Store",
    "StoredHierarchy",
    "build_session",
    "latest_release",
    "resolve_edges",
    "resolve_lineage",
]
