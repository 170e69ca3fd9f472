"""Stored tables of the delivery data, read with declared schemas.

Each reader selects its columns by name and fails early, with the missing
names, when a column is absent; column pruning and filters then reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

ISSUE_FIELDS = T.StructType([
    T.StructField("summary", _S),
    T.StructField("status", T.StructType([T.StructField("name", _S)])),
    T.StructField("created", _S),
    T.StructField("updated", _S),
    T.StructField("project", T.StructType([T.StructField("key", _S)])),
    T.StructField("issuetype", T.StructType([T.StructField("name", _S)])),
    T.StructField("parent", T.StructType([
        T.StructField("key", _S),
        T.StructField("fields", T.StructType([T.StructField("summary", _S)])),
    ])),
    T.StructField("resolutiondate", _S),
    T.StructField("priority", T.StructType([T.StructField("name", _S)])),
])

SCHEMAS: dict[str, T.StructType] = {
    "tracker_projects": T.StructType([
        T.StructField("project_key", _S), T.StructField("project_id", T.LongType()),
        T.StructField("project_name", _S), T.StructField("phase", _S),
    ]),
    "export_runs": T.StructType([
        T.StructField("export_id", T.LongType()), T.StructField("project_key", _S),
        T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType()),
        T.StructField("outcome", _S), T.StructField("resumed_from", T.LongType()),
        T.StructField("pages_planned", T.IntegerType()),
    ]),
    "tracker_issues": T.StructType([
        T.StructField("issue_id", T.LongType()), T.StructField("issue_key", _S),
        T.StructField("export_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
        T.StructField("fields", ISSUE_FIELDS),
    ]),
    "subtask_snapshot": T.StructType([
        T.StructField("epic_key", _S), T.StructField("story_key", _S), T.StructField("story_title", _S),
        T.StructField("lake", _S), T.StructField("issue_key", _S), T.StructField("title", _S),
        T.StructField("status", _S), T.StructField("created_raw", _S), T.StructField("updated_raw", _S),
        T.StructField("subtask_count", T.IntegerType()), T.StructField("category", _S),
        T.StructField("phase", _S),
    ]),
    "snapshot_lines": T.StructType([
        T.StructField("file_name", _S), T.StructField("line_no", T.LongType()), T.StructField("line", _S),
    ]),
    "delivery_plan": T.StructType([
        T.StructField("plan_id", _S), T.StructField("title", _S), T.StructField("lake", _S),
        T.StructField("due_raw", _S), T.StructField("phase", _S),
    ]),
}


class MissingColumnsError(ValueError):
    pass


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    Raises ``MissingColumnsError`` naming every absent column.  Extra
    columns are dropped; nested struct fields must be present as declared.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        actual = df.schema[f.name].dataType
        if actual == f.dataType:
            cols.append(df[f.name])
        elif isinstance(f.dataType, T.StructType):
            _check_struct(actual, f.dataType, f"{what}.{f.name}")
            cols.append(_struct_by_name(df[f.name], actual, f.dataType).alias(f.name))
        else:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _struct_by_name(c, actual: T.StructType, declared: T.StructType):
    # Casting a struct matches fields by position; rebuild it by name instead.
    names = {f.name: f.dataType for f in actual.fields}
    parts = []
    for f in declared.fields:
        sub = c.getField(f.name)
        if isinstance(f.dataType, T.StructType) and names[f.name] != f.dataType:
            sub = _struct_by_name(sub, names[f.name], f.dataType)
        elif names[f.name] != f.dataType:
            sub = sub.cast(f.dataType)
        parts.append(sub.alias(f.name))
    return F.when(c.isNotNull(), F.struct(*parts))


def _check_struct(actual: T.DataType, declared: T.StructType, path: str) -> None:
    if not isinstance(actual, T.StructType):
        raise MissingColumnsError(f"{path} is {actual.simpleString()}, expected a struct")
    names = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in names]
    if missing:
        raise MissingColumnsError(f"{path} lacks required fields: {', '.join(missing)}")
    for f in declared.fields:
        if isinstance(f.dataType, T.StructType):
            _check_struct(names[f.name], f.dataType, f"{path}.{f.name}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and conform it to its declared schema."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return conform(df, SCHEMAS[name], name)
