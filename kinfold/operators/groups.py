"""Passenger groupings and the survival features derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.operators.components import connected_components
from kinfold.operators.evidence import (
    NEUTRAL_SURVIVAL_RATE,
    Evidence,
    Grouping,
    with_group_totals,
)
from kinfold.operators.lookup import lookup

TICKET_GROUPING = Grouping("ticket", ("ticket",))
SURNAME_GROUPING = Grouping("surname", ("surname_key",))
EXACT_SURNAME_GROUPING = Grouping("surname", ("surname",))
# Passengers with the same surname and fare are most likely one family, even on separate tickets.
FAMILY_GROUPING = Grouping("kin", ("surname", "fare"))
COMPOSITE_GROUPING = Grouping("group", ("group_id",))

_BOOKING_GROUPING = Grouping("booking", ("ticket",))


def with_group_id(passengers: DataFrame) -> DataFrame:
    """Add ``booking_size`` and ``group_id``, keyed on the ticket if shared, otherwise on surname, class and port."""
    family_key = F.concat_ws(
        "_",
        F.lit("family"),
        "surname_key",
        "pclass",
        F.coalesce("embarked", F.lit("nan")),
    )
    is_shared = _BOOKING_GROUPING.size > 1
    group_id = F.when(is_shared, F.concat(F.lit("ticket_"), "ticket")).otherwise(
        family_key
    )
    booking_size = F.when(is_shared, _BOOKING_GROUPING.size).when(
        F.col("ticket").isNotNull(), 1
    )
    joined_df = with_group_totals(
        passengers, passengers, _BOOKING_GROUPING.where(is_shared)
    )
    return joined_df.select(
        *passengers.columns,
        booking_size.alias("booking_size"),
        group_id.alias("group_id")
    )


def get_surname_evidence(grouping: Grouping = SURNAME_GROUPING) -> Evidence:
    """The other labelled bearers of a surname, if it is not empty and two labelled passengers bear it."""
    return grouping.others.only_if((F.col("surname") != "") & (grouping.labelled >= 2))


def survival_rate(evidence: Evidence) -> Column:
    """Return the observed survival rate, or ``NEUTRAL_SURVIVAL_RATE`` if there are no observations."""
    return F.coalesce(evidence.rate, F.lit(NEUTRAL_SURVIVAL_RATE))


def build_any_other_signals() -> dict[str, Column]:
    """Build signals for whether any other member survived, from ``FAMILY_GROUPING`` and ``TICKET_GROUPING`` totals.

    ``combined_signal`` uses the family and falls back to the ticket if the family has no observations.
    ``two_pass_signal`` counts a survivor in either group.
    """
    return {
        "family_signal": FAMILY_GROUPING.others.any_survived,
        "ticket_signal": TICKET_GROUPING.others.any_survived,
        "combined_signal": FAMILY_GROUPING.others.or_else(
            TICKET_GROUPING.others
        ).any_survived,
        "two_pass_signal": (
            FAMILY_GROUPING.others + TICKET_GROUPING.others
        ).any_survived,
    }


def with_travel_group(passengers: DataFrame) -> DataFrame:
    """Add ``travel_group``, the connected component of passengers linked by shared tickets and families.

    The nodes are tickets rather than passengers, and each ticket of a family has an edge to the family's
    smallest ticket. The graph therefore has fewer edges than there are passengers, regardless of group size.
    """
    has_valid_keys = (
        (F.col("surname") != "")
        & F.col("fare").isNotNull()
        & F.col("ticket").isNotNull()
    )
    bookings = (
        passengers.where(has_valid_keys)
        .select(*FAMILY_GROUPING.keys, "ticket")
        .distinct()
    )
    families = bookings.groupBy(*FAMILY_GROUPING.keys).agg(
        F.count("*").alias("tickets"), F.min("ticket").alias("first_ticket")
    )
    edges = lookup(
        bookings,
        families.where(F.col("tickets") > 1),
        FAMILY_GROUPING.keys,
        "tickets",
        spread_by="ticket",
    )
    components = connected_components(edges.select("ticket", "first_ticket")).toDF(
        "ticket", "linked"
    )
    tickets = passengers.groupBy("ticket").count().join(components, "ticket", "left")
    joined_df = lookup(passengers, tickets, ["ticket"], "count")
    return joined_df.withColumn("travel_group", F.coalesce("linked", "ticket")).drop(
        "linked", "count"
    )
