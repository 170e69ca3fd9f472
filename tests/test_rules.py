"""Text, date and status rules on hand-made values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliveryscope.functions import (
    classify_title,
    is_closed,
    is_delivered,
    is_in_progress,
    normalize_story_id,
    parse_created,
    parse_due,
    parse_instant,
    size_letter,
    size_points,
    story_tag,
    tag_lake,
)


def apply(spark, fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tag_lake(spark):
    got = apply(spark, tag_lake, ["[Sales - 12] x", "[E-SHOP - 1] y", "no tag", "[] x [A-1]", None,
                                  "[  Vendas  ] t", "[-] x", "a\n[b]", "[x\n] [RH-2]"])
    assert got == ["Sales", "E", None, "] x [A", None, "Vendas", None, "b", "RH"]


def test_classify_titles(spark):
    got = apply(spark, classify_title, ["storybug RN-FMK", "HISTORY BUG", "rn-fmk 1", "RN-12", "RN12",
                                        "RETURN", "ÉRN", None, "story\tbug", "x rn_1", "a RN", "RN"])
    assert got == ["Story Bug", "Story Bug", "RN-FMK", "RN", "Desenvolvimento/Outros", "Desenvolvimento/Outros",
                   "Desenvolvimento/Outros", "Desenvolvimento/Outros", "Story Bug", "Desenvolvimento/Outros", "RN", "RN"]


def test_story_tag_and_id(spark):
    assert apply(spark, story_tag, ["[] x [A-1]", "[VENDAS - 12] t", "none", None, "[a [b] c"]) == [
        "A-1", "VENDAS - 12", None, None, "a [b"]
    got = apply(spark, normalize_story_id, ["[ sales  -  1 ]", "a - - b", None, "vendas-12", "[ Vendas  -  12 ]",
                                            " [x - 3]\t"])
    assert got == ["SALES-1", "A--B", None, "VENDAS-12", "VENDAS-12", "X-3"]


def test_size_points(spark):
    titles = ["TAMANHO:M", "TAMANHO: GG", "Tamanho: P", "TAMANHO: m", "x TAMANHO: X TAMANHO: P", None, "TAMANHO: G"]
    assert apply(spark, size_letter, titles) == ["M", "G", None, None, "P", None, "G"]
    assert apply(spark, size_points, titles) == [5, 8, 0, 0, 3, 0, 8]


def test_parse_created(spark):
    got = apply(spark, parse_created, [
        "2026-03-16T22:30:00.000-0300", " 2026-03-16 22:30:00 ", "3/4/2026", "31/02/2026", "sem data", None,
        "2026-03-16T22:30:00Z", "2026-03-16T22:30:00.123456+00:00", "2026-03-16", "10:30",
    ])
    assert got == [
        dt.datetime(2026, 3, 16, 22, 30), dt.datetime(2026, 3, 16, 22, 30), dt.datetime(2026, 4, 3), None, None, None,
        dt.datetime(2026, 3, 16, 22, 30), dt.datetime(2026, 3, 16, 22, 30, 0, 123456), None, None,
    ]


def test_parse_instant_applies_offset(spark):
    got = apply(spark, parse_instant, [
        "2026-03-16T22:30:00.000-0300", "2026-03-16T22:30:00.000-03:00", "2026-03-16T22:30:00Z",
        "2026-03-16 22:30:00", "unknown", None, "2026-03-16T22:30:00.000+0000",
    ])
    assert got == [
        dt.datetime(2026, 3, 17, 1, 30), dt.datetime(2026, 3, 17, 1, 30), dt.datetime(2026, 3, 16, 22, 30),
        dt.datetime(2026, 3, 16, 22, 30), None, None, dt.datetime(2026, 3, 16, 22, 30),
    ]


def test_parse_due(spark):
    got = apply(spark, parse_due, ["3/4/2026", "03/04/2026", "31/02/2026", "2026-04-11", "", None, " 1/10/2025 ", "3/4/26"])
    assert got == [dt.date(2026, 4, 3), dt.date(2026, 4, 3), None, dt.date(2026, 4, 11), None, None, dt.date(2025, 10, 1), None]


@pytest.mark.parametrize("status, delivered, closed, progress", [
    ("Done", True, True, False),
    (" done ", True, False, False),
    ("DONE", True, False, False),
    ("Cancelado", False, True, False),
    ("Concluído", True, True, False),
    ("CONCLUÍDO", True, False, False),
    ("In Progress", False, False, True),
    (" In Progress ", False, False, False),
    ("IN PROGRESS", False, False, True),
    (None, False, False, False),
    (" Resolved\t", True, False, False),
])
def test_status_flags(spark, status, delivered, closed, progress):
    df = spark.createDataFrame([(status,)], "s string")
    row = df.select(is_delivered("s"), is_closed("s"), is_in_progress("s")).first()
    assert tuple(row) == (delivered, closed, progress)
