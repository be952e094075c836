"""Read the four manually maintained site sheets, exported as Parquet or CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from passerby.functions.numbers import safe_cast, parse_number
from passerby.sources.feeds import column_name
from passerby.sources.files import literal_path
from passerby.sources.tables import SITE_SHEETS, require_columns
from passerby.sources.warehouse import Warehouse


def read_sheet(source: Warehouse, name: str, separator: str = ",") -> DataFrame:
    """Read a sheet and cast it to its declared schema, matching columns by name in any order.

    ``row_no`` records the sheet's row order and is the tiebreaker for duplicate IDs. Raises a
    ``LayoutError`` if a column is missing.
    """
    if source.has(name):
        df = source.spark.read.parquet(literal_path(source.path(name)))
    elif source.files.exists(csv_path := f"{source.root}/{name}.csv"):
        df = source.spark.read.csv(
            literal_path(csv_path),
            header=True,
            sep=separator,
            escape='"',
            multiLine=True,
        )
    else:
        raise FileNotFoundError(
            f"{source.root} holds neither {name}.parquet nor {name}.csv."
        )

    df = df.toDF(*map(column_name, df.columns))
    if "row_no" not in df.columns:
        df = df.withColumn("row_no", monotonically_increasing_id())
    stored_types = dict(df.dtypes)
    columns = SITE_SHEETS[name].columns
    require_columns(name, stored_types, columns)
    return df.selectExpr(
        *(
            f"{_build_cast_expr(column, stored_types[column], dtype)} AS {column}"
            for column, dtype in columns.items()
        )
    )


def _build_cast_expr(column: str, stored_type: str, target_type: str) -> str:
    if stored_type != "string" or target_type == "string":
        return f"try_cast({column} AS {target_type})"
    numeric_expr = safe_cast(parse_number(column), target_type)
    # Try a direct cast first: IDs of 16 or more digits can lose precision when parsed as a double.
    return (
        numeric_expr
        if target_type == "double"
        else f"coalesce(try_cast({column} AS {target_type}), {numeric_expr})"
    )
