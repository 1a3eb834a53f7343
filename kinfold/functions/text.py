"""Extract surnames, titles, decks and ticket prefixes from free text. These expressions never fail on bad input.

The regexes trim all Unicode whitespace, whereas Spark's ``trim`` removes only spaces.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rare titles, keyed by social group.
TITLE_GROUPS = {
    "Miss": ("Mlle", "Ms"),
    "Mrs": ("Mme",),
    "Royalty": ("Lady", "Countess", "the Countess", "Don", "Dona", "Sir", "Jonkheer"),
    "Officer": ("Capt", "Col", "Major", "Dr", "Rev"),
}

# Rare titles, keyed by the basic title for the same sex.
BASIC_TITLES = {
    "Miss": ("Mme", "Ms", "Lady", "Mlle", "the Countess", "Dona"),
    "Mr": ("Don", "Rev", "Dr", "Major", "Sir", "Col", "Capt", "Jonkheer"),
}


def surname(full_name: Column) -> Column:
    """Extract the text before the first comma, or the whole name if there is no comma."""
    return F.regexp_extract(full_name, r"(?U)^\s*+([^,]*[^,\s]|)", 1)


def title(full_name: Column) -> Column:
    """Extract the text between the first comma and the next period or comma; empty if there is no comma."""
    return F.regexp_extract(full_name, r"(?U),\s*+([^.,]*[^.,\s]|)", 1)


def normalize_synonyms(word: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Map ``word`` to its canonical key in ``synonyms``, leaving unlisted values unchanged."""
    return F.coalesce(
        *[
            F.when(word.isin(*aliases), canonical)
            for canonical, aliases in synonyms.items()
        ],
        word
    )


def deck(cabin: Column, keep_top_deck: bool = False) -> Column:
    """Return the cabin's first character, or 'U' (unknown) for a null cabin and, by default, the rare deck 'T'."""
    letter = F.substring(cabin, 1, 1)
    return F.coalesce(
        letter if keep_top_deck else F.nullif(letter, F.lit("T")), F.lit("U")
    )


def ticket_prefix(ticket: Column) -> Column:
    """Return the first token, uppercased and without periods or slashes; 'NONE' if there are fewer than two tokens."""
    first_token = F.regexp_extract(ticket, r"(?U)^\s*+(\S++)\s++\S", 1)
    cleaned = F.replace(
        F.replace(F.nullif(first_token, F.lit("")), F.lit(".")), F.lit("/")
    )
    return F.coalesce(F.upper(cleaned), F.lit("NONE"))
