"""SQL for parsing numbers from manually edited or spreadsheet-exported text."""

_DECIMAL_PATTERN = (
    r"^\s*+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\s*+\z"
)


def parse_number(value: str) -> str:
    """Parse a string as a double. Non-decimal input such as ``NaN``, ``#VALUE!`` or ``12f`` becomes null."""
    return f"CASE WHEN {value} RLIKE r'{_DECIMAL_PATTERN}' THEN double({value}) END"


def safe_cast(value: str, dtype: str) -> str:
    """Cast a double to ``double``, ``int`` or ``bigint``. Integer casts return null for a fraction or on overflow."""
    if dtype == "double":
        return value
    return f"CASE WHEN {value} = rint({value}) THEN try_cast({value} AS {dtype}) END"
