"""SQL fragment builders for expressions that span dozens of columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def text(value: str) -> str:
    """Format ``value`` as a string literal. Also escapes ``$``, since Spark SQL expands ``${...}`` inside quotes."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals."""
    return ", ".join(map(text, values))


def doubles(values: Iterable[float]) -> str:
    """Format ``values`` as an array literal of doubles, without loss of precision."""
    return "array(" + ", ".join(f"{value!r}D" for value in values) + ")"


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier, since supplier column names can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def number(name: str) -> str:
    """Build SQL that reads a floating-point column with NaN replaced by null."""
    return f"nanvl({quoted(name)}, NULL)"


def nan_to_null_exprs(dtypes: Mapping[str, str]) -> list[str]:
    """Build select expressions that keep the column names and replace NaN with null in double columns."""
    return [
        f"{number(name)} AS {quoted(name)}" if dtype == "double" else quoted(name)
        for name, dtype in dtypes.items()
    ]


def row_sum(columns: Iterable[str]) -> str:
    """Build SQL for the row-wise sum of floating-point columns, treating null and NaN as 0.

    Only rows containing a null or NaN fall back to ``aggregate``. Guarding each of 68 terms instead
    would generate a method too large for the JVM to compile.
    """
    terms = [quoted(name) for name in columns] or ["0D"]
    null_safe_sum = f"aggregate(array({', '.join(terms)}), 0D, (total, term) -> total + nanvl(coalesce(term, 0D), 0D))"
    return f"coalesce(nanvl({' + '.join(terms)}, NULL), {null_safe_sum})"


def stable_round(expression: str, decimals: int) -> str:
    """Build SQL that deterministically rounds a value derived from sums, half away from zero.

    The low-order bits of a floating-point sum depend on summation order. They are rounded off first,
    so an exact tie such as 9.375 rounds the same way on every run.
    """
    return f"round(round({expression}, {decimals + 7}), {decimals})"


def stack_rows(columns: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Build a generator expression that emits one row per entry of ``rows``, each a list of SQL expressions."""
    structs = (
        ", ".join(
            f"{value} AS {name}" for name, value in zip(columns, row, strict=True)
        )
        for row in rows
    )
    return expr(
        "inline(array(" + ", ".join(f"struct({fields})" for fields in structs) + "))"
    )
