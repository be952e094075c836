"""SQL predicates for the filters that saved selections and campaigns store as columns."""

# Half-open interval where a null bound means unbounded. A null date matches only if both bounds are null.
IN_DATE_RANGE = (
    "(date_from IS NULL OR date >= date_from) AND (date_to IS NULL OR date < date_to)"
)


def is_filter_set(filter_values: str) -> str:
    """Build a predicate that is true if a list filter is neither null nor empty."""
    return f"coalesce(array_size({filter_values}), 0) > 0"


def passes(filter_values: str, value: str) -> str:
    """Build a predicate that is true if a list filter is unset or contains ``value``."""
    return f"(NOT {is_filter_set(filter_values)} OR array_contains({filter_values}, {value}))"
