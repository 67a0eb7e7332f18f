"""Declared schemas of the domain tables and validated reads.

Every job reads its inputs through :func:`read_table`, which checks the
file's own schema against the declared one before reading with the declared
schema, so a missing or mistyped column fails the job instead of turning
into NULLs.  Parquet column pruning and filter pushdown still apply, since
the declared schema is only the upper bound of what a plan reads.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslift.operators.clean import rename_columns

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_DATE, _TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Columns in file order.
SCHEMAS: dict[str, T.StructType] = {
    "store_master": _schema(
        ("store_id", _L), ("store_type", _S), ("store_size", _L), ("region_code", _S), ("opened_on", _DATE)
    ),
    "weekly_dept_sales": _schema(
        ("store_id", _L), ("dept", _I), ("week_date", _DATE), ("is_holiday", _B),
        ("weekly_sales", _D), ("loaded_at", _TS), ("source_file", _S),
    ),
    "store_week_features": _schema(
        ("store_id", _L), ("week_date", _DATE), ("is_holiday", _B), ("temperature", _D), ("fuel_price", _D),
        ("markdown1", _S), ("markdown2", _S), ("markdown3", _S), ("markdown4", _S), ("markdown5", _S),
        ("cpi", _S), ("unemployment", _S), ("loaded_at", _TS),
    ),
    "ad_budgets": _schema(
        ("obs_id", _L), ("market_id", _L), ("week_date", _DATE), ("tv_budget", _D),
        ("radio_budget", _D), ("newspaper_budget", _D), ("sales", _D),
    ),
    "store_promo_panel": _schema(
        ("obs_id", _L), ("store_id", _L), ("obs_date", _DATE), ("ad_spend", _D), ("promotion", _I), ("sales", _D)
    ),
    "promo_plans": _schema(
        ("plan_id", _L), ("store_id", _L), ("week_date", _DATE), ("planned_ad_spend", _D), ("promotion", _I)
    ),
    "posterior_samples": _schema(
        ("run_id", _L), ("parameter", _S), ("chain", _I), ("draw", _I), ("value", _D)
    ),
    "market_master": _schema(("market_id", _L), ("region_code", _S), ("market_size", _S), ("channel_mix", _S)),
}

#: The tables that the inspection jobs report on.
DOMAIN_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name != "market_master")


class SchemaMismatch(ValueError):
    """The file's columns do not match the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise :class:`SchemaMismatch` naming every missing or mistyped column."""
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        dtype = have.get(field.name.lower())
        if dtype is None:
            problems.append(f"{field.name} is missing")
        elif dtype != field.dataType:
            problems.append(f"{field.name} is {dtype.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _footer(uri: str, names: Sequence[str]) -> list[str | None]:
    """The stored type of each column of one Parquet file; None for a missing column."""
    system, path = pa.fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as file:
        found = {f.name.lower(): f.type for f in pq.read_schema(file)}
    # The unit and zone of a timestamp are up to its writer.
    kind = lambda t: None if t is None else "timestamp" if pa.types.is_timestamp(t) else str(t)
    return [kind(found.get(name.lower())) for name in names]


def check_table(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` where any file of a table differs from the declared schema.

    Spark takes the schema of a folder from one of its files.  The footers of
    the others are read on the executors and compared with that one.  Where
    only Spark's own readers can open the files, a type that differs is still
    found, but a column that only some files lack is not.
    """
    table = spark.read.parquet(path)
    check_schema(table.schema, declared, name)
    files = table.inputFiles()
    if len(files) < 2:
        return
    names = declared.names

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch.column("file").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(uris), pa.array([_footer(u, names) for u in uris], pa.list_(pa.string()))], names=["file", "types"])

    if files[0].split(":")[0] not in ("file", "hdfs", "s3", "gs"):
        check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, declared, name)
        return
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 256))
    kinds = listed.mapInArrow(footers, "file string, types array<string>").groupBy("types").agg(F.min("file").alias("file")).collect()
    for i, column in enumerate(names):
        without = [k["file"] for k in kinds if k["types"][i] is None]
        if without:
            raise SchemaMismatch(f"{name}: {column} is missing in {without[0]}")
        if len({k["types"][i] for k in kinds}) > 1:
            raise SchemaMismatch(f"{name}: {column} has several types: " + ", ".join(f"{k['types'][i]} in {k['file']}" for k in kinds))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read a domain table with its declared schema, checking its files first."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if validate:
        check_table(spark, path, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV with a header; the given schema, else inferred types.

    A blank header cell becomes ``_c0``; CR-only line ends are accepted.
    """
    reader = spark.read.option("header", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_delivered(spark: SparkSession, path: str, names: dict[str, str]) -> tuple[DataFrame, T.StructType]:
    """Read a CSV delivery without a declared schema; also return the schema as inferred.

    Column names come from the header, where a blank cell reads as ``_c0``
    (the number is its place), and are changed by ``names``; types come from
    the values of all rows.  Whole numbers become ``bigint``.  A column
    without any value holds missing numbers.  An empty field is NULL and the
    text NaN is NaN.  Lines may end in a carriage return, a line feed or both.
    A header that lacks one of ``names`` fails with :class:`SchemaMismatch`.
    """
    raw = read_csv(spark, path)
    missing = [header for header in names if header not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{path}: no column named " + ", ".join(missing))
    text = [f.name for f in raw.schema if f.dataType == _S]
    filled = raw.agg(*[F.count(f"`{c}`").alias(c) for c in text]).first() if text else {}
    wanted = {}
    for field in raw.schema:
        whole = isinstance(field.dataType, T.IntegralType) or (isinstance(field.dataType, T.DecimalType) and field.dataType.scale <= 0)
        number = isinstance(field.dataType, T.FractionalType) or (field.name in text and not filled[field.name])
        wanted[field.name] = _L if whole else _D if number else field.dataType
    typed = raw.select(*[F.col(f"`{c}`").cast(dtype).alias(c) for c, dtype in wanted.items()])
    return rename_columns(typed, names), raw.schema


def schema_rows(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """(table_name, position, column_name, data_type) for each table's columns.

    Built from file metadata only: no data is scanned.
    """
    rows = [
        (table, pos, field.name.lower(), field.dataType.simpleString())
        for table, schema in tables.items()
        for pos, field in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
