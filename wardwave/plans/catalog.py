"""Registry of all plans by name, with their reference SQL statements where available."""

from wardwave.plans import (
    learning,
    messages,
    monitor,
    recordings,
    signals,
    storage,
    streams,
    trends,
)
from wardwave.plans.base import Plan

_MODULES = (recordings, messages, storage, monitor, signals, trends, streams, learning)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if hasattr(member, "is_plan")
}
STATEMENTS: dict[str, str] = {
    name.removesuffix("_SQL").lower(): member
    for module in _MODULES
    for name, member in vars(module).items()
    if name.endswith("_SQL")
}
