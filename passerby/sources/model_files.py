"""Load a folder of monthly Parquet files as one model table, tolerating schema drift between files.

A month processed by another tool may store its numbers as strings or in a wider type, which would fail a plain Spark
read. Instead, each layout is read with its stored schema and then cast, with invalid values becoming null.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby.functions.numbers import safe_cast, parse_number
from passerby.functions.sql import number, quoted, stack_rows, text
from passerby.sources.files import literal_path
from passerby.sources.layouts import Layout, LayoutIndex
from passerby.sources.peeks import NANOSECOND_TIMESTAMP_TYPE
from passerby.sources.tables import TABLES, to_ddl, create_local_df

# On a local disk Hadoop keeps a checksum beside each file. Other tools don't update it when they edit the file.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_NUMERIC_TYPES = ("int", "bigint", "double")
_DIMENSIONS = ("hour", "radius", "is_grand_total", "is_default", "age_sort")


def read_model_files(
    spark: SparkSession, folder: str, table: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read the files under ``folder`` and cast them to the schema of the clean ``table``. Hidden files are skipped.

    Numbers may be whitespace-padded strings, integers may be written as 3.0, and flags may be booleans. Unparseable
    values, NaN, fractions or overflows in integer columns, and missing columns become null. Demographics keep any
    extra ``*_reach`` columns. If ``names`` is given, nothing else in the folder is listed or read.
    """
    return _read_and_cast(spark, folder, table, (), names)


def build_cast_report(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Report the row count, null count, failed cast count and total for each source file and metric."""
    metrics = [
        name
        for name, dtype in TABLES[table].columns.items()
        if dtype in _NUMERIC_TYPES and name not in _DIMENSIONS
    ]
    agg_exprs = (
        F.expr(
            f"struct(count_if({name} IS NULL), count_if({name}_unfit), double(sum({name}))) AS {name}"
        )
        for name in metrics
    )
    stats_df = (
        _read_and_cast(spark, folder, table, metrics)
        .groupBy("source_file")
        .agg(F.expr("count(*) AS row_count"), *agg_exprs)
    )
    rows = (
        (text(name), "row_count", f"{name}.col1", f"{name}.col2", f"{name}.col3")
        for name in metrics
    )
    return stats_df.select(
        "source_file",
        stack_rows(
            ("metric", "row_count", "null_values", "unfit_values", "total"), rows
        ),
    )


def _read_and_cast(
    spark: SparkSession,
    folder: str,
    table: str,
    audit_columns: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    columns = TABLES[table].columns
    layouts = LayoutIndex(spark, folder, names).layouts(columns)
    if not layouts:
        return _cast_columns(
            create_local_df(spark, [], columns), columns, columns, audit_columns
        )
    if table == "demographics":
        extra_columns = {
            name for layout in layouts for name in _get_stored_types(layout)
        } - columns.keys()
        columns = {
            **columns,
            **{
                name: "double"
                for name in sorted(extra_columns)
                if name.endswith("_reach")
            },
        }
    dfs = (
        _cast_columns(
            _scan(spark, folder, layout),
            _get_stored_types(layout),
            columns,
            audit_columns,
        )
        for layout in layouts
    )
    return reduce(DataFrame.union, dfs)


def _get_stored_types(layout: Layout) -> dict[str, str]:
    """Return the readable column types. Partition columns are strings and override file columns of the same name."""
    types = {**layout.columns, **dict.fromkeys(filter(None, layout.folders), "string")}
    return {name.lower(): dtype for name, dtype in types.items() if dtype}


def _scan(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    types = _get_stored_types(layout)
    if NANOSECOND_TIMESTAMP_TYPE in types.values():
        # Spark rejects files with nanosecond timestamps unless the session reads them as longs.
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    schema = to_ddl(
        {
            name: "bigint" if dtype == NANOSECOND_TIMESTAMP_TYPE else dtype
            for name, dtype in types.items()
        }
        or {"_": "string"}
    )
    reader = spark.read.schema(schema).options(**_NO_LOCAL_CHECKSUM_OPTIONS)
    if layout.paths != [folder]:
        reader = reader.option("basePath", folder)
    return reader.parquet(*map(literal_path, layout.paths))


def _cast_columns(
    df: DataFrame,
    stored_types: Mapping[str, str],
    target_types: Mapping[str, str],
    audit_columns: Sequence[str],
) -> DataFrame:
    cast_exprs = {
        name: _build_cast_expr(name, stored_types.get(name), dtype)
        for name, dtype in target_types.items()
    }
    failure_conditions = (
        f"{name if name in stored_types else 'NULL'} IS NOT NULL AND {cast_exprs[name]} IS NULL"
        for name in audit_columns
    )
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items()),
        *(
            f"{condition} AS {name}_unfit"
            for name, condition in zip(audit_columns, failure_conditions)
        ),
    )


def _build_cast_expr(name: str, stored_type: str | None, target_type: str) -> str:
    """Build the SQL to cast a column. Columns already of the target type are not cast, preserving predicate pushdown."""
    expr = quoted(name)
    if stored_type is None:
        return f"CAST(NULL AS {target_type})"
    if stored_type == target_type:
        return number(name) if target_type == "double" else expr
    if stored_type == "boolean" and target_type in _NUMERIC_TYPES:
        return f"CAST({expr} AS {target_type})"
    if stored_type == NANOSECOND_TIMESTAMP_TYPE:
        expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {expr} DIV 1000000000)"
    is_fractional = stored_type in ("float", "double") or stored_type.startswith(
        "decimal"
    )
    if target_type in _NUMERIC_TYPES:
        return safe_cast(
            (
                f"nanvl(double({expr}), NULL)"
                if is_fractional
                else parse_number(f"string({expr})")
            ),
            target_type,
        )
    if target_type == "string" and is_fractional:
        return f"coalesce(string({safe_cast(f'double({expr})', 'bigint')}), nullif(string({expr}), 'NaN'))"
    return f"try_cast(string({expr}) AS {target_type})"
