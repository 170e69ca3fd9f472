"""Business rules of the delivery tracker, in one frozen object.

Every operator takes its constants from here, so a team can tune the
status vocabularies, the category rules or the forecast scenarios without
touching the operators themselves.  The defaults are the rules the
dashboard has always used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DeliveryRules:
    # Statuses that count a subtask as delivered, compared after trimming
    # white space and lower-casing.  Cancelled work earns credit.
    delivered_statuses: tuple[str, ...] = (
        "done", "closed", "resolved", "concluído", "concluida", "canceled", "cancelled",
    )
    # Statuses that count a subtask as closed, compared exactly (case and spaces).
    closed_statuses: tuple[str, ...] = (
        "Done", "Closed", "Resolved", "Concluído", "Concluida", "Canceled", "Cancelled", "Cancelado",
    )
    # Lower-cased, untrimmed status that marks work in progress.
    in_progress_status: str = "in progress"

    # Category labels, in the order the title rules try them.
    story_bug_label: str = "Story Bug"
    framework_rule_label: str = "RN-FMK"
    business_rule_label: str = "RN"
    other_label: str = "Desenvolvimento/Outros"
    # Categories whose open subtasks are watched for ageing.
    critical_categories: tuple[str, ...] = ("Story Bug", "RN", "RN-FMK")
    # Age, in whole days, beyond which an open critical subtask is stale.
    stale_after_days: int = 7

    # Story size letters after the 'TAMANHO:' marker and their points.
    size_points: tuple[tuple[str, int], ...] = (("P", 3), ("M", 5), ("G", 8))

    # Forecast scenarios and their pace factors.
    scenarios: tuple[tuple[str, float], ...] = (("best", 1.3), ("current", 1.0), ("worst", 0.7))
    # Shape of the expected S-curve: inflection point and steepness.
    curve_midpoint: float = 0.4
    curve_steepness: float = 8.0
    # Floor of the story-point pace, in points per burn-up row.
    min_points_pace: float = 0.01
    # Decimal places kept before comparing sums of fractional credit.
    credit_decimals: int = 6

    # Dates the dashboard used as defaults.
    default_as_of: dt.datetime = field(default=dt.datetime(2026, 3, 20, 12, 0, 0))
    default_anchor: dt.date = field(default=dt.date(2026, 3, 13))


DEFAULT_RULES = DeliveryRules()

# Header of the 11-column subtask snapshot file, in file order.
SNAPSHOT_HEADER = (
    "Epico", "Historia", "Titulo Historia", "Data-Lake", "Chave", "Titulo", "Status",
    "Data Criacao", "Data Atualizacao", "Quantidade Subtarefas", "Categoria_Analise",
)

# Our column names for the same 11 fields, in the same order.
SNAPSHOT_COLUMNS = (
    "epic_key", "story_key", "story_title", "lake", "issue_key", "title", "status",
    "created_raw", "updated_raw", "subtask_count", "category",
)

# Snapshot columns where the text 'N/A' or an empty string stands for a missing value.
NA_COLUMNS = ("epic_key", "story_key", "story_title", "lake")
