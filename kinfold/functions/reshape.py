"""Expressions that unpivot columns into rows in a single scan of the input."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each variant (e.g. a model or group type) to its column expressions, keyed by column name.
Variants = Mapping[str, Mapping[str, Column]]


def build_variant_array(key_field: str, variants: Variants) -> Column:
    """Build an array with one struct per variant: the variant name in ``key_field``, followed by its columns."""
    structs = [
        F.struct(
            F.lit(variant).alias(key_field),
            *[value.alias(name) for name, value in columns.items()]
        )
        for variant, columns in variants.items()
    ]
    return F.array(*structs)


def explode_variants(key_col: str, variants: Variants) -> Column:
    """Generate one row per variant: the variant name in ``key_col``, followed by its columns."""
    return F.inline(build_variant_array(key_col, variants))


def unpivot_values(
    key_col: str, value_col: str, values: Mapping[str, Column]
) -> Column:
    """Generate one row per entry of ``values``, with the key in ``key_col`` and the value in ``value_col``."""
    return explode_variants(
        key_col, {variant: {value_col: value} for variant, value in values.items()}
    )
