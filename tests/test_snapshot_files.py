"""Snapshot CSV reading, repair, loading and writing, on small made-up files."""

import os
from collections import Counter

from golden import snapshot_df

from deliveryscope.config import SNAPSHOT_COLUMNS
from deliveryscope.sources import snapshot_csv as sc

HEADER = sc.HEADER_TEXT
BOM = "\ufeff"


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_quoted_records_span_lines_and_keep_doubled_quotes(spark):
    lines = lines_df(spark, {"a.csv": [
        BOM + HEADER,
        'E1,H1,"[SALES - 1] Orders, big",SALES,T1,"He said ""hi""",Done,2026-03-02,2026-03-03,0,RN',
        'E1,H1,t,SALES,T2,"two',
        'lines",To Do,c,u,0,RN',
        "",
        HEADER,
        "E1,H1,t,SALES,T3,short",
        "E1,H1,t,SALES,T4,x,Done,c,u,zero,RN",
        "N/A,,t,N/A,T5,x,Done,c,u,,RN",
    ]})
    got = {r["line_no"]: r for r in sc.read_subtask_csv(lines).collect()}
    assert sorted(got) == [2, 3, 9]
    assert got[2]["story_title"] == "[SALES - 1] Orders, big" and got[2]["title"] == 'He said "hi"'
    assert got[3]["title"] == "two\nlines" and got[3]["status"] == "To Do"
    assert (got[9]["epic_key"], got[9]["story_key"], got[9]["lake"], got[9]["subtask_count"]) == (None, None, None, None)
    reasons = {r["line_no"]: r["reason"] for r in sc.quarantine_quoted(lines).collect()}
    assert reasons == {7: "too_few_fields", 8: "bad_subtask_count"}


def test_bad_header_file_gives_no_rows(spark):
    lines = lines_df(spark, {"b.csv": ["Epico,Historia", "E1,H1,t,L,T1,x,Done,c,u,0,RN"]})
    assert sc.read_subtask_csv(lines).count() == 0
    assert [r["reason"] for r in sc.quarantine_quoted(lines).collect()] == ["bad_header"]


def test_repair_keeps_five_fields_at_each_end(spark):
    lines = lines_df(spark, {"c.csv": [
        BOM + HEADER,
        "e,h,t,l,k,a, b, c,Done,c,u,0,RN",
        "e,h,t,l,k,\"Map, clean\" ,Done,c,u,x,RN",
        "",
        "e,h,t,l,k,only ten,Done,c,u,0",
        HEADER,
    ]})
    got = {r["line_no"]: r for r in sc.repair_ragged_csv(lines).collect()}
    assert sorted(got) == [2, 3]
    assert got[2]["title"] == "a, b, c" and got[2]["status"] == "Done" and got[2]["subtask_count"] == 0
    assert got[3]["title"] == "Map, clean" and got[3]["subtask_count"] is None


def test_load_recovers_only_ragged_rejects(spark, scratch_dir):
    lines = lines_df(spark, {"d.csv": [
        HEADER,
        "e,h,t,l,k1,plain,Done,c,u,0,RN",
        "e,h,t,l,k2,a, b,Done,c,u,0,RN",
        "e,h,t,l,k3,short",
    ]})
    loaded = {r["line_no"]: (r["source"], r["title"]) for r in sc.load_subtask_files(lines).collect()}
    assert loaded == {2: ("quoted", "plain"), 3: ("repaired", "a, b")}
    assert [r["line_no"] for r in sc.quarantine_loaded(lines).collect()] == [4]
    table = os.path.join(scratch_dir, "snapshot")
    assert sc.append_snapshot(sc.load_subtask_files(lines), table) == 2
    assert sc.append_snapshot(sc.load_subtask_files(lines), table) == 0
    assert spark.read.parquet(table).count() == 2


def test_written_files_read_back_to_the_same_rows(spark, scratch_dir):
    from golden import SNAPSHOT_ROWS

    # Made-up rows with quotes, commas, line breaks, N/A parents and NULLs.
    odd = [
        ("N/A", "", None, "N/A", "T10", 'say "x", then\nstop', None, "2026-03-02", None, 0, "RN"),
        ("E9", "H9", "t", "A", "T12", "a\rb", "a\r\nb", "c\r", "u", 3, "RN"),
        ("E9", "H9", "[A - 1] t, u", "A", "T11", "  spaced  ", " done ", "c", "u", None, "Story Bug"),
    ]
    snap = snapshot_df(spark, SNAPSHOT_ROWS + odd)
    out = os.path.join(scratch_dir, "csv")
    sc.write_subtask_csv(snap, out)
    phase_dir = os.path.join(out, "phase=ONDA_3")
    files = [f for f in os.listdir(phase_dir) if f.endswith(".txt")]
    assert len(files) == 1
    back = sc.read_subtask_csv(sc.read_snapshot_lines(spark, os.path.join(phase_dir, files[0])))
    got = Counter(tuple(r[c] for c in SNAPSHOT_COLUMNS) for r in back.collect())

    def as_read(row):
        row = list(row)
        for i in range(4):
            row[i] = None if row[i] in (None, "", "N/A") else row[i]
        return tuple(None if v == "" else v for v in row)

    want = Counter(as_read(r) for r in SNAPSHOT_ROWS + odd)
    assert got == want
    records = sc.subtask_csv_records(snap).collect()
    assert sum(r["is_header"] for r in records) == 1
    assert not any(r["record"].startswith(BOM) for r in records)


def test_load_runner_checks_files_and_is_rerunnable(spark, scratch_dir):
    import pytest

    from deliveryscope.plans.loading import run_load_snapshot_files

    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    with open(os.path.join(folder, "ONDA_9.csv"), "w", encoding="utf-8") as fh:
        # Made-up snapshot lines: one good, one ragged, one short.
        fh.write(BOM + HEADER + "\ne,h,t,l,k1,plain,Done,c,u,0,RN\ne,h,t,l,k2,a, b,Done,c,u,0,RN\ne,h,t\n")
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    assert run_load_snapshot_files(spark, folder, table, quarantine) == 2
    assert run_load_snapshot_files(spark, folder, table, quarantine) == 0
    assert [r["reason"] for r in spark.read.parquet(quarantine).collect()] == ["too_few_fields"]
    with pytest.raises(Exception):
        run_load_snapshot_files(spark, os.path.join(scratch_dir, "missing.csv"), table, quarantine)


def test_line_numbers_follow_the_file_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big.csv")
    with open(path, "w", encoding="utf-8") as fh:
        for i in range(1, 20001):
            fh.write(f"line {i},x\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = sc.read_snapshot_lines(spark, path)
        assert lines.rdd.getNumPartitions() >= 1
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 20000
    assert all(got[i] == f"line {i},x" for i in range(1, 20001))


def test_quotes_inside_bare_fields_are_text(spark):
    # Made-up titles with stray quotes.
    lines = lines_df(spark, {"a.csv": [
        HEADER,
        'e,h,t,l,k1,fix 5" pipe,Done,c,u,0,RN',
        'e,h,t,l,k2,fix "login" page,Done,c,u,0,RN',
        ',h,t,l,k3,"a "" b',
        'c, 5"" d",Done,c,u,0,"RN"',
        'e,h,t,l,k4,"x"y,Done,c,u,0,RN',
        'e,h,t,l,k5,"never closed,Done,c,u,0,RN',
        'e,h,t,l,k6,after it,Done,c,u,0,RN',
    ]})
    got = {r["issue_key"]: r["title"] for r in sc.read_subtask_csv(lines).collect()}
    assert got == {"k1": 'fix 5" pipe', "k2": 'fix "login" page', "k3": 'a " b\nc, 5" d'}
    rejected = {r["line_no"]: r["reason"] for r in sc.quarantine_quoted(lines).collect()}
    assert rejected == {6: "malformed_quotes", 7: "unclosed_quote", 8: "unclosed_quote"}


def test_records_equal_those_of_a_csv_library(spark):
    import csv
    import io
    import random

    from deliveryscope.sources.csv_lines import field_texts, quoted_records

    rnd = random.Random(5)
    files, want = {}, {}
    for f in range(4):
        rows = [["".join(rnd.choice('ab",\n ') for _ in range(rnd.randrange(6))) for _ in range(3)] for _ in range(150)]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows(rows)
        files[str(f)] = out.getvalue().split("\n")[:-1]
        want[str(f)] = rows
    records = quoted_records(lines_df(spark, files)).select("file_name", "line_no", field_texts("record").alias("f"))
    got = {f: [] for f in files}
    for r in sorted(records.collect(), key=lambda r: r.line_no):
        got[r.file_name].append(r.f)
    assert got == want


def test_files_of_one_name_and_new_versions_load_whole(spark, scratch_dir):
    from deliveryscope.plans.loading import run_load_snapshot_files

    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    paths = []
    for week in ("w1", "w2"):
        os.makedirs(os.path.join(scratch_dir, week))
        paths.append(os.path.join(scratch_dir, week, "ONDA_3.csv"))

    def write(path, key, when, header=HEADER):
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(f"{header}\r\ne,h,t,l,{key},plain,Done,c,u,0,RN\r\ne,{key}\r\n")
        os.utime(path, (when, when))

    write(paths[0], "k1", 1_000_000)
    assert run_load_snapshot_files(spark, paths[0], table, quarantine) == 1
    write(paths[1], "k2", 1_000_000)
    assert run_load_snapshot_files(spark, paths, table, quarantine) == 1
    write(paths[0], "k3", 2_000_000)
    assert run_load_snapshot_files(spark, paths, table, quarantine) == 1
    assert run_load_snapshot_files(spark, paths, table, quarantine) == 0
    assert {(r.issue_key, r.category) for r in spark.read.parquet(table).collect()} == {("k1", "RN"), ("k2", "RN"), ("k3", "RN")}
    assert sorted(r.record for r in spark.read.parquet(quarantine).collect()) == ["e,k1", "e,k2", "e,k3"]


def test_plan_files_are_read_by_column_name(spark, scratch_dir):
    import datetime as dt

    import pytest

    from deliveryscope.plans.loading import run_load_plan_files

    files = {p: os.path.join(scratch_dir, f"{p}.csv") for p in ("ONDA_3", "ONDA_4")}
    with open(files["ONDA_3"], "w", encoding="utf-8") as fh:
        fh.write(BOM + 'id_historia,titulo,lake,data_fim\nS - 1,"a, ""b""\nTAMANHO: M",N/A,02/03/2026\n,,,\n')
    with open(files["ONDA_4"], "w", encoding="utf-8") as fh:
        fh.write("data_fim,owner,lake,titulo,id_historia\n2026-03-04,me,SALES,t,S-2\n")
    table = os.path.join(scratch_dir, "plan")
    got = sorted((tuple(r) for r in run_load_plan_files(spark, files, table).collect()), key=str)
    assert got == [
        ("ONDA_3", "S - 1", "S-1", 'a, "b"\nTAMANHO: M', None, "02/03/2026", dt.date(2026, 3, 2), 5),
        ("ONDA_3", None, None, None, None, None, None, 0),
        ("ONDA_4", "S-2", "S-2", "t", "SALES", "2026-03-04", dt.date(2026, 3, 4), 0),
    ]
    with open(files["ONDA_4"], "w", encoding="utf-8") as fh:
        fh.write("data_fim,lake,id_historia\n")
    with pytest.raises(Exception, match="titulo"):
        run_load_plan_files(spark, files, table)
