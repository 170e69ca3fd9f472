"""Delivery analytics on Spark.

From issue-tracker exports, subtask snapshots and hand-kept delivery plans,
the package flattens the epic / story / subtask tree, cleans and classifies
work items, and computes progress KPIs, stale-work reports, planned versus
delivered burn-ups in stories and story points, expected-delivery curves
and completion forecasts, for every project phase and workstream at once.

Operators are lazy ``DataFrame -> DataFrame`` functions built from native
Spark expressions; ``deliveryscope.jobs`` wires them to stored tables.
"""

from .config import DEFAULT_RULES, DeliveryRules

__all__ = ["DEFAULT_RULES", "DeliveryRules"]
