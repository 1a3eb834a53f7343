"""Predicates that identify *protected* passengers (women and children).

Women and children in the same group tend to have the same outcome, so the correction rules use their
labels as evidence. The rules identify boys in different ways, which can disagree on unusual names.
None of these predicates returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.traits import CHILD_AGE, null_as_false


def _is_female_or_child(is_child: Column) -> Column:
    return null_as_false((F.col("sex") == "female") | is_child)


def by_title() -> Column:
    """Match passengers who are female or have the title 'Master'."""
    return _is_female_or_child(F.col("title") == "Master")


def by_name() -> Column:
    """Match passengers who are female or whose name contains 'Master'."""
    return _is_female_or_child(F.col("full_name").contains("Master"))


def by_age() -> Column:
    """Match passengers who are female or known to be under 14."""
    return _is_female_or_child(F.col("age") < CHILD_AGE)


def by_title_or_age() -> Column:
    """Match passengers who are female, have the title 'Master' or are known to be under 14."""
    return by_title() | by_age()


def by_pattern_or_age() -> Column:
    """Match passengers who are female, known to be under 14, or whose name has 'Master' followed by any character."""
    return _is_female_or_child(F.col("full_name").rlike("(?s)Master.")) | by_age()


PROTECTED_DEFINITIONS = (by_title, by_name, by_age, by_title_or_age, by_pattern_or_age)
