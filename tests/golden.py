"""The hand-worked example: nine subtasks and five plan lines of one phase.

All names and texts are made up for the tests.
"""

SNAPSHOT_ROWS = [
    ("E1", "H1", "[SALES - 1] Orders TAMANHO: P", "SALES", "T1", "Build", "Done",
     "2026-03-02T09:00:00.000-0300", "2026-03-16T10:00:00.000-0300", 0, "Desenvolvimento/Outros"),
    ("E1", "H1", "[SALES - 1] Orders TAMANHO: P", "SALES", "T2", "RN 12 tax", "Canceled",
     "2026-03-02T09:00:00.000-0300", "2026-03-16T22:30:00.000-0300", 0, "RN"),
    ("E1", "H2", "[SALES-2] Returns TAMANHO: M", "SALES", "T3", "Map, clean, load", "done",
     "2026-03-02T09:00:00.000-0300", "2026-03-19T10:00:00.000-0300", 0, "Desenvolvimento/Outros"),
    ("E1", "H2", "[SALES-2] Returns TAMANHO: M", "SALES", "T4", "RN-FMK audit", "Cancelado",
     "2026-03-02T09:00:00.000-0300", "2026-03-19T10:00:00.000-0300", 0, "RN-FMK"),
    ("E1", "H3", "[SALES -3] Quotes TAMANHO: G", "SALES", "T5", "Story Bug totals", "In Progress",
     "2026-03-10T09:00:00.000-0300", "2026-03-19T10:00:00.000-0300", 0, "Story Bug"),
    ("E1", "H3", "[SALES -3] Quotes TAMANHO: G", "SALES", "T6", "RN 7 rounding", "To Do",
     "2026-03-12T13:00:00.000-0300", "2026-03-12T13:00:00.000-0300", 0, "RN"),
    ("E2", "H4", "[HR-1] Payroll TAMANHO: M", "HR", "T7", "Build", "Closed",
     "2026-03-02T09:00:00.000-0300", "2026-03-20T08:00:00.000-0300", 0, "Desenvolvimento/Outros"),
    ("E2", "H5", "[HR-9] Extra TAMANHO: P", "HR", "T8", "Build", "Done",
     "2026-03-02T09:00:00.000-0300", "2026-03-18T10:00:00.000-0300", 0, "Desenvolvimento/Outros"),
    ("E2", "H5", "[HR-9] Extra TAMANHO: P", "HR", "T9", "Review", "RESOLVED",
     "2026-03-02T09:00:00.000-0300", "2026-03-19T10:00:00.000-0300", 0, "Desenvolvimento/Outros"),
]

PLAN_ROWS = [
    ("[SALES - 1]", "Orders TAMANHO: P", "SALES", "14/03/2026"),
    ("[SALES - 2]", "Returns TAMANHO: M", "SALES", "18/03/2026"),
    ("sales-3", "Quotes TAMANHO: G", "SALES", "25/03/2026"),
    ("[HR-1]", "Payroll TAMANHO: M", "HR", "25/03/2026"),
    ("[HR-2]", "Leave", "HR", "27/03/2026"),
]

PHASE = "ONDA_3"


def snapshot_df(spark, rows=SNAPSHOT_ROWS, phase=PHASE):
    from deliveryscope.sources.tables import SCHEMAS

    return spark.createDataFrame([(*r, phase) for r in rows], SCHEMAS["subtask_snapshot"])


def plan_df(spark, rows=PLAN_ROWS, phase=PHASE):
    from deliveryscope.sources.tables import SCHEMAS

    return spark.createDataFrame([(*r, phase) for r in rows], SCHEMAS["delivery_plan"])
