"""Row-level features derived from a single passenger record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions import text

CHILD_AGE = 14


def derived_feature_columns() -> dict[str, Column]:
    """Return the derived columns added to every passenger table. Spark prunes any that a job does not use."""
    surname = text.surname(F.col("full_name"))
    title = text.title(F.col("full_name"))
    return {
        "surname": surname,
        "surname_key": F.lower(surname),
        "title": title,
        "title_group": text.normalize_synonyms(title, text.TITLE_GROUPS),
        "deck": text.deck(F.col("cabin")),
        "raw_prefix": text.ticket_prefix(F.col("ticket")),
        "family_size": F.col("sibsp") + F.col("parch") + 1,
    }


def is_train() -> Column:
    """Return whether the passenger is in the labelled training split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return whether the passenger is in the test split."""
    return F.col("split") == "test"


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls replaced by false."""
    return F.coalesce(condition, F.lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return null_as_false(condition).cast("int")


def sex_pclass() -> Column:
    """Encode sex and class as one integer: 1 to 3 for males, 4 to 6 for females, null otherwise."""
    return F.col("pclass") + F.when(F.col("sex") == "male", 0).when(
        F.col("sex") == "female", 3
    )
