"""Reports, integrity rules and write workflows for clinic data, as PySpark jobs."""

from wardbook.session import build_session
from wardbook.sources.database import Changes, Database

__all__ = ["Changes", "Database", "build_session"]
