"""Status flags under the tracker's two meanings of done.

*Delivered* compares the trimmed, lower-cased status with one vocabulary;
*closed* compares the raw status exactly with another.  So 'Cancelado' is
closed but not delivered, and 'DONE' is delivered but not closed.  A NULL
status is false on every flag, never NULL, so that an all-delivered test
over a story is blocked by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_RULES, DeliveryRules
from .text import col_of, strip_ws


def is_delivered(status: Column | str, rules: DeliveryRules = DEFAULT_RULES) -> Column:
    norm = F.lower(strip_ws(status))
    return F.coalesce(norm.isin(*rules.delivered_statuses), F.lit(False))


def is_closed(status: Column | str, rules: DeliveryRules = DEFAULT_RULES) -> Column:
    return F.coalesce(col_of(status).isin(*rules.closed_statuses), F.lit(False))


def is_in_progress(status: Column | str, rules: DeliveryRules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.lower(col_of(status)) == F.lit(rules.in_progress_status), F.lit(False))
