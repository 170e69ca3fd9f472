"""Every query with reference SQL returns exactly what the SQL returns."""

import os

import pytest
from oracle_compare import compare, duck

from deliveryscope import jobs, oracle

SQL = oracle.all_sql()


def datasets(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, which):
    base = os.path.join(data_dir, which)
    if not os.path.isdir(base):
        pytest.skip(f"{which} tables not present")
    df = getattr(jobs, f"{name}_job")(spark, base)
    got = [tuple(r) for r in df.collect()]
    con = duck(base)
    want = con.execute(SQL[name]).fetchall()
    cols = [c[0] for c in con.description]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    diff = compare(got, want, df.columns)
    assert diff is None, diff
