"""The three age bands used to route person records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from sliceworks.functions import ColumnOrName, as_column

# Band labels and the inclusive bounds of the middle band.
YOUNG, MIDDLE, OLD = AGE_BANDS = ("below_18", "between_18_and_60", "above_60")
MIDDLE_FROM, MIDDLE_TO = 18, 60


def age_band(age: ColumnOrName) -> Column:
    """Return the band for a numeric age, or null if the age is null."""
    age = as_column(age)
    return (
        when(age < MIDDLE_FROM, YOUNG)
        .when(age <= MIDDLE_TO, MIDDLE)
        .when(age > MIDDLE_TO, OLD)
    )
