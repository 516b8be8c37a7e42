"""A PySpark warehouse for daily weather-station observations."""

from skyledger.plans.warehouse import Warehouse
from skyledger.session import build_session

__all__ = ["Warehouse", "build_session"]
