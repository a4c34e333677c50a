"""Load oil-tank run tickets into production-accounting tables with Spark, and audit the result."""

from haulbook.config import DIRECT, MAPPED, Corrections, LoadConfig
from haulbook.operators.charts import SiteRule
from haulbook.plans.in_place import load_in_place
from haulbook.plans.jobs import LoadRejectedError, preflight, run_load, run_schedule
from haulbook.plans.load import Load
from haulbook.plans.repairs import void_duplicates
from haulbook.session import build_session
from haulbook.sources.schemas import SchemaError
from haulbook.sources.tables import Tables, read_named_tables, read_tables

__all__ = [
    "DIRECT",
    "MAPPED",
    "Corrections",
    "Load",
    "LoadConfig",
    "LoadRejectedError",
    "SchemaError",
    "SiteRule",
    "Tables",
    "build_session",
    "load_in_place",
    "preflight",
    "read_named_tables",
    "read_tables",
    "run_load",
    "run_schedule",
    "void_duplicates",
]
