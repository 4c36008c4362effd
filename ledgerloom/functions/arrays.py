"""Column expressions for small arrays and maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def twice_median(sorted_values: Column) -> Column:
    """Sum the two middle values of a sorted array; null if it is empty. Unlike the median, this is always exact."""
    size = F.size(sorted_values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)) + F.get(
        sorted_values, F.shiftright(size, 1)
    )


def format_map(map_col: Column | str) -> Column:
    """Format a map as ``A=1,B=2``, sorted by key."""
    entries = F.sort_array(F.map_entries(map_col))
    return F.array_join(
        F.transform(entries, lambda entry: F.concat_ws("=", entry.key, entry.value)),
        ",",
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
