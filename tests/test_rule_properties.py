"""The text rules against a plain-Python statement of the same rules, on generated titles."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deliveryscope.functions import classify_title, normalize_story_id, size_points, story_tag, tag_lake

# Characters that exercise the rules: brackets, hyphens, spaces, tabs, letters that
# spell the markers, digits, an accented letter and an underscore.
ALPHABET = "[]- \tRNFMKSTORYBUGtamnhoPMGx1_É:"
titles = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)


def py_tag_lake(t):
    m = re.search(r"\[([^\n]+?)\]", t)
    if not m:
        return None
    v = m.group(1).strip()
    if "-" in v:
        v = v.split("-")[0].strip()
    return v or None


def py_classify(t):
    u = t.upper()
    if re.search(r"STORY\s*BUG", u):
        return "Story Bug"
    if "RN-FMK" in u:
        return "RN-FMK"
    if re.search(r"(?<![^\W_]|_)RN(?![^\W_]|_)", u):
        return "RN"
    return "Desenvolvimento/Outros"


def py_story_id(t):
    m = re.search(r"\[([^\]]+)\]", t)
    if not m:
        return None
    v = m.group(1).strip().upper().replace("[", "").replace("]", "")
    v = " ".join(v.split())
    return v.replace(" - ", "-").replace(" -", "-").replace("- ", "-")


def py_points(t):
    m = re.search(r"TAMANHO:\s*([PGM])", t)
    return {"P": 3, "M": 5, "G": 8}.get(m.group(1), 0) if m else 0


@settings(max_examples=15, deadline=None)
@given(titles)
def test_rules_match_plain_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        "t", tag_lake("t").alias("lake"), classify_title("t").alias("cat"),
        normalize_story_id(story_tag("t")).alias("sid"), size_points("t").alias("pts"),
    ).collect()
    for r in got:
        t = r["t"]
        assert r["lake"] == py_tag_lake(t), t
        assert r["cat"] == py_classify(t), t
        assert r["sid"] == py_story_id(t), t
        assert r["pts"] == py_points(t), t


def test_story_id_ignores_case_and_hyphen_spacing(spark):
    spellings = ["[VENDAS - 12]", "[vendas-12]", "[ Vendas  -  12 ]", "[Vendas -12]", "[vendas- 12]"]
    df = spark.createDataFrame([(s,) for s in spellings], "t string")
    ids = {r[0] for r in df.select(normalize_story_id(story_tag(F.col("t")))).collect()}
    assert ids == {"VENDAS-12"}


def test_detail_listing_orders_like_a_window(spark, data_dir):
    import os

    from pyspark.sql import Window

    from deliveryscope.operators.subtasks import detail_listing
    from deliveryscope.operators.views import clean_snapshot
    from deliveryscope.sources.tables import read_table

    snap = read_table(spark, os.path.join(data_dir, "odd"), "subtask_snapshot")
    cols = ["lake", "story_key", "story_title", "issue_key", "title", "status", "category"]
    for order_by in ("status", "lake"):
        got = detail_listing(snap, order_by)
        rest = [c for c in cols if c not in (order_by, "issue_key")]
        order = [F.col(order_by).desc(), F.col("issue_key").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]
        want = clean_snapshot(snap).select("phase", *cols).withColumn(
            "row_no", F.row_number().over(Window.partitionBy("phase").orderBy(*order))
        )
        key = ["phase", "row_no", *cols]
        assert sorted(map(tuple, got.select(*key).collect()), key=repr) == sorted(
            map(tuple, want.select(*key).collect()), key=repr)
