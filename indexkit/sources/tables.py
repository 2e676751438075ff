"""Stored tables: their specs, readers and versioned writers.

A stored table lives in a folder of versions. Each write goes to a new
version folder and becomes visible only when Spark has written its
``_SUCCESS`` marker, so readers see either the old table or the whole new
one, and a job stopped half way leaves the previous version current.
Replacing a table never overwrites the folder it is being read from.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, unique key, defaults and declared checks."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("DECIMAL("):
        p, s = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _TYPES[name]


def _schema(columns: str) -> T.StructType:
    """A schema from ``"name TYPE, name TYPE"`` with the types above."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, typ = part.split()
        fields.append(T.StructField(name, _type(typ), True))
    return T.StructType(fields)


ICE_LINES = TableSpec(
    "ice_lines",
    _schema("file_name STRING, line_no INT, line STRING, file_modified TIMESTAMP_NTZ"),
    keys=("file_name", "line_no"),
    not_null=("file_name", "line_no", "line", "file_modified"),
)

ICE_SOURCE_DEFAULT = "NSIDC Sea Ice Index v4"

ICE_EXTENT = TableSpec(
    "ice_extent",
    _schema(
        "year INT, month INT, region STRING, extent_mkm2 DECIMAL(8,4), anomaly_mkm2 DECIMAL(8,4), "
        "source STRING, loaded_at TIMESTAMP_NTZ"
    ),
    keys=("year", "month", "region"),
    not_null=("year", "month", "region"),
    defaults={"source": ICE_SOURCE_DEFAULT},
    max_length={"region": 50},
)

SHIPPING_STATS = TableSpec(
    "shipping_stats",
    _schema(
        "year INT, cargo_type STRING, volume_mt DECIMAL(10,3), vessel_count INT, route STRING, "
        "source STRING, loaded_at TIMESTAMP_NTZ"
    ),
    keys=("year", "cargo_type", "route"),
    not_null=("year",),
    defaults={"route": "NSR"},
    max_length={"cargo_type": 50, "route": 30},
)

# Rows that earlier loads appended to the cargo table without regard to its key.
SHIPPING_APPENDS = TableSpec("shipping_appends", SHIPPING_STATS.schema, not_null=("year",))

SHIPPING_REPORTS = TableSpec(
    "shipping_reports",
    _schema(
        "report_id BIGINT, year INT, cargo_type STRING, volume_mt DOUBLE, route STRING, "
        "source STRING, reported_at TIMESTAMP_NTZ"
    ),
    keys=("report_id",),
    not_null=("report_id", "year", "cargo_type", "route", "reported_at"),
)

ROUTE_ECONOMICS = TableSpec(
    "route_economics",
    _schema(
        "id BIGINT, year INT, route STRING, origin_port STRING, dest_port STRING, distance_nm INT, "
        "distance_eca_nm INT, avg_transit_days DECIMAL(5,1), source STRING, corridor STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    keys=("id",),
    not_null=("year", "route"),
    max_length={"route": 30, "origin_port": 100, "dest_port": 100},
)

SANCTION_COUNTS = TableSpec(
    "sanction_counts",
    _schema("year INT, packages INT"),
    keys=("year",),
    not_null=("year", "packages"),
)

# Weights of the composite score: ice, trade, route, geopolitical risk.
DEFAULT_WEIGHTS = {"ice": 0.30, "trade": 0.25, "route": 0.25, "geo": 0.20}

CORRIDOR_METRICS = TableSpec(
    "corridor_metrics",
    _schema(
        "corridor STRING, year INT, month INT, ice_index DECIMAL(6,4), trade_index DECIMAL(6,4), "
        "route_index DECIMAL(6,4), geo_risk DECIMAL(6,4), score DECIMAL(6,4), w_ice DECIMAL(4,3), "
        "w_trade DECIMAL(4,3), w_route DECIMAL(4,3), w_geo DECIMAL(4,3), calculated_at TIMESTAMP_NTZ"
    ),
    keys=("corridor", "year", "month"),
    not_null=("corridor", "year"),
    defaults={
        "w_ice": DEFAULT_WEIGHTS["ice"],
        "w_trade": DEFAULT_WEIGHTS["trade"],
        "w_route": DEFAULT_WEIGHTS["route"],
        "w_geo": DEFAULT_WEIGHTS["geo"],
    },
)

METRIC_RUNS = TableSpec(
    "metric_runs",
    T.StructType([*_schema("id BIGINT, run_id BIGINT").fields, *CORRIDOR_METRICS.schema.fields]),
    keys=("id",),
    not_null=("id", "run_id", "corridor", "year", "calculated_at"),
)

CORRIDOR_SCORES = TableSpec(
    "corridor_scores",
    _schema(
        "corridor STRING, year INT, ice_index DOUBLE, trade_index DOUBLE, route_index DOUBLE, "
        "geo_risk DOUBLE, score DOUBLE"
    ),
    keys=("corridor", "year"),
    not_null=("corridor", "year"),
)

SPECS = {
    s.name: s
    for s in (ICE_LINES, ICE_EXTENT, SHIPPING_STATS, SHIPPING_APPENDS, SHIPPING_REPORTS, ROUTE_ECONOMICS, SANCTION_COUNTS, METRIC_RUNS)
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from a folder of tables with its declared schema.

    Declaring the schema skips inference and pins the decimal and timestamp
    types whatever wrote the files.
    """
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(tables_dir, name))


def conform(df: DataFrame, spec: TableSpec, now: datetime | Column | None = None) -> DataFrame:
    """Shape rows to a table spec.

    Omitted columns get their default (weights, text) or, for audit
    timestamps, ``now``; values are cast to the declared types, which rounds
    decimals half away from zero from the value's shortest decimal text. An
    explicit NULL stays NULL.
    """
    now_col = _now_col(now)
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            c = F.col(f.name)
        elif f.name in spec.defaults:
            c = F.lit(spec.defaults[f.name])
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = now_col
        else:
            c = F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def evolve_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Align an older table with a newer spec.

    Absent columns are added with their default (or NULL) and every column
    takes the spec's type, so strings widen and decimals take the declared
    scale. Columns the spec does not know are kept at the end. Applying it
    twice gives the same frame.
    """
    out = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            default = spec.defaults.get(f.name)
            out.append(F.lit(default).cast(f.dataType).alias(f.name))
    extra = [F.col(c) for c in df.columns if c not in spec.columns]
    return df.select(*out, *extra)


def _now_col(now: datetime | Column | None) -> Column:
    if now is None:
        return F.localtimestamp()
    if isinstance(now, Column):
        return now.cast("timestamp_ntz")
    return F.lit(now).cast("timestamp_ntz")


# ---------------------------------------------------------------- versions

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed versions of a stored table, oldest first."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, path: str, before: str | None = None) -> str | None:
    """Path of the newest committed version, optionally older than ``before``."""
    names = committed_versions(spark, path)
    if before is not None:
        names = [n for n in names if n < f"version={before}"]
    return f"{path.rstrip('/')}/{names[-1]}" if names else None


def new_version_id() -> str:
    """A version id that sorts after every earlier one on the same clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, version: str | None = None, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new committed version of the table at ``path``.

    Returns the version's folder. Nothing existing is removed. A given
    ``version`` that is already committed is returned as it is, which makes
    a replayed write (after a restart) idempotent; a half-written folder of
    that version is left alone and the rows go to a sibling folder that
    sorts after it and before the next version.
    """
    base = path.rstrip("/")
    if version is None:
        version = new_version_id()
    else:
        done = [n for n in committed_versions(df.sparkSession, base) if n == f"version={version}" or n.startswith(f"version={version}-")]
        if done:
            return f"{base}/{done[-1]}"
        p, fs = _fs(df.sparkSession, f"{base}/version={version}")
        if fs.exists(p):
            version = f"{version}-{uuid.uuid4().hex[:8]}"
    out = f"{base}/version={version}"
    writer = df.write.mode("errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(out)
    return out


def read_version(spark: SparkSession, version_path: str, spec: TableSpec | None = None) -> DataFrame:
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(version_path)


def read_current(spark: SparkSession, path: str, spec: TableSpec, fallback: DataFrame | None = None) -> DataFrame:
    """The current version of a stored table, or ``fallback`` (or an empty
    table) when nothing has been committed yet."""
    latest = latest_version(spark, path)
    if latest is not None:
        return evolve_schema(read_version(spark, latest), spec).select(*spec.columns)
    if fallback is not None:
        return fallback
    return spark.createDataFrame([], spec.schema)


def replace_table(df: DataFrame, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Full refresh: the new version holds exactly ``df``; returns it read back."""
    out = write_version(df, path)
    spark = df.sparkSession
    return read_version(spark, out, spec)


# Quotes are doubled, so backslashes are plain text; NULL has a mark of its own.
CSV = {
    "header": True, "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> str:
    """Export rows as gzipped CSV with a header and no index column, as a new
    version under ``path``; the newest committed version replaces earlier
    exports for readers. A gzipped file is read by one task, so files are of
    limited size. Returns the version's folder."""
    return write_version(df, path, fmt="csv", compression="gzip", maxRecordsPerFile=PART_ROWS, **CSV)


def read_csv(spark: SparkSession, version_path: str, schema: T.StructType) -> DataFrame:
    """An export of ``write_csv`` as it was written."""
    return spark.read.schema(schema).options(**CSV).csv(version_path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder this session names for checkpoints and job tables.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder); a
    cluster sets it to storage every executor can reach.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return f"{work_dir(spark)}/indexkit/{job}/{new_version_id()}"


def stored_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the tables that jobs over ``tables_dir`` keep between
    runs, under the shared work folder."""
    return f"{work_dir(spark)}/indexkit/stored/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


# Logical run time of a job when the session does not name one, so that a
# re-run writes the same audit timestamps.
DEFAULT_RUN_TIME = datetime(2025, 1, 1, 0, 0, 0)


def run_time(spark: SparkSession) -> datetime:
    """The job's logical run time: session setting ``indexkit.run_time``
    (ISO text) or ``DEFAULT_RUN_TIME``."""
    v = spark.conf.get("indexkit.run_time", None)
    return datetime.fromisoformat(v) if v else DEFAULT_RUN_TIME


# Rows that a task sorts or joins at once: some 100 MB.
PART_ROWS = 500_000


def deal_out(df: DataFrame, rows: int | None, *keys: str) -> DataFrame:
    """``df`` brought together by ``keys`` in parts of limited size, so that a
    task's memory doesn't grow with the table.

    ``rows`` says how many rows to plan for. If they fit the session's shuffle
    partitions, or it is None, Spark deals them out when it needs to.
    """
    parts = -(-(rows or 0) // PART_ROWS)
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under ``path`` and read it
    back.

    Cuts the lineage so later branches read the stored rows instead of
    recomputing them. Each call writes a fresh folder, so nothing earlier
    is touched.
    """
    out = f"{path.rstrip('/')}/{new_version_id()}"
    df.write.mode("errorifexists").parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)
