"""Medallion analytics for retail data on Apache Spark."""

from spokehouse.cleaning.clean import clean
from spokehouse.entities import ENTITIES, Entity
from spokehouse.ingest.load import BronzeLoader, LoadOptions
from spokehouse.lakehouse import MERGE_LAYOUTS, Lakehouse, merge_layouts
from spokehouse.operators.merge import MergeRule
from spokehouse.plans.layers import build_gold, build_silver, run_layers
from spokehouse.plans.merging import merge_layers
from spokehouse.plans.reconciliation import reconcile
from spokehouse.session import build_session
from spokehouse.sources.landing import LandingArea
from spokehouse.storage.scratch import workspace
from spokehouse.storage.targets import Folder, Table
from spokehouse.storage.upsert import upsert
from spokehouse.streaming.runner import StreamRun

__all__ = [
    "ENTITIES",
    "MERGE_LAYOUTS",
    "BronzeLoader",
    "Entity",
    "Folder",
    "Lakehouse",
    "LandingArea",
    "LoadOptions",
    "MergeRule",
    "StreamRun",
    "Table",
    "build_gold",
    "build_session",
    "build_silver",
    "clean",
    "merge_layers",
    "merge_layouts",
    "reconcile",
    "run_layers",
    "upsert",
    "workspace",
]
