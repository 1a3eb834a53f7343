"""Rules that override a prediction based on the outcomes of a group's women and children.

Each rule set first computes an override per test passenger, independently of any prediction, in the
columns ``forced``, ``rule`` and ``evidence_count``. :func:`apply_override` then applies it to any
number of prediction sets, so the evidence is aggregated once and applying it is idempotent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions import protected
from kinfold.functions.traits import null_as_false, is_test, is_train
from kinfold.operators.evidence import (
    Evidence,
    Grouping,
    unlabelled_with_group_totals,
    with_group_totals,
)
from kinfold.operators.folds import make_fold_splits, explode_repeats
from kinfold.operators.groups import with_group_id
from kinfold.operators.imputation import AGE_BY_LEVELS, impute_with_medians

PROTECTED_BY_TICKET = Grouping("on_ticket", ("ticket",), witness="protected")
PROTECTED_BY_GROUP = Grouping("in_group", ("group_id",), witness="protected")
PROTECTED_BY_EXACT_SURNAME = Grouping("of_surname", ("surname",), witness="protected")
PROTECTED_BY_SURNAME_CLASS = Grouping(
    "in_class", ("surname_key", "pclass"), witness="protected"
)

# A surname shared by more passengers than this is assumed to span unrelated families.
MAX_FAMILY_SURNAME_COUNT = 4
# Inclusive probability range in which a prediction is considered borderline.
BORDERLINE_PROB_RANGE = (0.30, 0.70)


def with_evidence(
    passengers: DataFrame, is_protected: Column, *groupings: Grouping
) -> DataFrame:
    """Return the test passengers with the ``protected`` flag and their group totals."""
    return unlabelled_with_group_totals(
        passengers.withColumn("protected", is_protected), *groupings
    )


def apply_override(df: DataFrame, output_col: str = "survived") -> DataFrame:
    """Write ``original`` to ``output_col`` with overrides applied; set ``rule`` to 'none' on unchanged rows."""
    is_changed = null_as_false(F.col("forced") != F.col("original"))
    return df.withColumns(
        {
            output_col: F.when(is_changed, F.col("forced")).otherwise(
                F.col("original")
            ),
            "rule": F.when(is_changed, F.col("rule")).otherwise("none"),
        }
    )


def correct(
    overrides: DataFrame, predictions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply a rule set's ``overrides`` to ``predictions``; a left join keeps passengers with no prediction."""
    original_df = predictions.withColumnRenamed("survived", "original")
    return apply_override(overrides.join(original_df, "passenger_id", how))


def build_two_way_override(evidence: Evidence) -> dict[str, Column]:
    """Build the override columns for a group whose labelled women and children all had the same outcome.

    Protected passengers are forced to 0 if they all died; other passengers are forced to 1 if they all survived.
    """
    force_died = F.col("protected") & evidence.all_died
    force_survived = ~F.col("protected") & evidence.all_survived
    return {
        "forced": F.when(force_died, 0).when(force_survived, 1),
        "rule": F.when(force_died, "group_died").when(force_survived, "group_survived"),
        "evidence_count": evidence.count,
    }


def predict_rule_only(evidence: Evidence) -> Column:
    """Predict survival for protected passengers only, unless :func:`build_two_way_override` applies."""
    return F.coalesce(
        build_two_way_override(evidence)["forced"], F.col("protected").cast("int")
    )


def composite_overrides(passengers: DataFrame) -> DataFrame:
    """Build two-way overrides, grouping by shared ticket and falling back to surname, class and port."""
    members = with_group_id(
        passengers.withColumn("protected", protected.by_title_or_age())
    )
    # Once group IDs are assigned, unprotected train rows can be dropped: they neither provide nor need evidence.
    relevant_df = members.where(F.col("protected") | is_test())
    filtered_grouping = PROTECTED_BY_GROUP.where(
        PROTECTED_BY_GROUP.everyone.exists & (PROTECTED_BY_GROUP.size > 1)
    )
    evidence_df = with_group_totals(members, relevant_df, filtered_grouping).where(
        is_test()
    )
    return evidence_df.withColumns(build_two_way_override(PROTECTED_BY_GROUP.everyone))


def build_ticket_overrides(passengers: DataFrame) -> DataFrame:
    """Build two-way overrides, grouping by ticket only."""
    evidence_df = with_evidence(
        passengers, protected.by_pattern_or_age(), PROTECTED_BY_TICKET
    )
    return evidence_df.withColumns(build_two_way_override(PROTECTED_BY_TICKET.everyone))


def conservative_overrides(passengers: DataFrame) -> DataFrame:
    """Build overrides that only force predictions to 0.

    A surname is used only if it is rare in train and has at least two labelled women or children in the class.
    """
    is_family = (
        (F.col("surname_key") != "")
        & (F.col("train_bearers") <= MAX_FAMILY_SURNAME_COUNT)
        & (PROTECTED_BY_SURNAME_CLASS.everyone.count >= 2)
    )
    return _build_negative_overrides(passengers, is_family)


def final_overrides(aged: DataFrame) -> DataFrame:
    """Build overrides that only force predictions to 0, for passengers with imputed ages.

    A surname is used only if it is rare across train and test combined.
    """
    return _build_negative_overrides(aged, F.col("bearers") <= MAX_FAMILY_SURNAME_COUNT)


def correct_if_borderline(passengers: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Override borderline predictions in ``scored_df`` (``prob``, ``original``) if ticket evidence is unanimous."""
    evidence_df = with_evidence(passengers, protected.by_age(), PROTECTED_BY_TICKET)
    signals_df = evidence_df.select(
        "passenger_id",
        PROTECTED_BY_TICKET.everyone.common_outcome.alias("ticket_signal"),
    )
    override = F.when(
        F.col("prob").between(*BORDERLINE_PROB_RANGE), F.col("ticket_signal")
    )
    return scored_df.join(signals_df, "passenger_id").withColumn(
        "survived", F.coalesce(override, "original")
    )


def prepare_group_members(
    passengers: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Add ``group_id`` and ``protected`` for rule evaluation, imputing ages first if ``medians`` is given."""
    members = with_group_id(passengers)
    if medians is not None:
        members = impute_with_medians(members, medians, [AGE_BY_LEVELS])
    return members.withColumn("protected", protected.by_pattern_or_age())


def predict_leave_one_out(passengers: DataFrame) -> DataFrame:
    """Return the train passengers with a rule-only ``predicted`` column that excludes their own label."""
    members = prepare_group_members(passengers)
    train_df = with_group_totals(members, members, PROTECTED_BY_GROUP).where(is_train())
    predicted = predict_rule_only(PROTECTED_BY_GROUP.others)
    return train_df.withColumns(
        {
            "evidence_count": PROTECTED_BY_GROUP.others.count,
            "predicted": predicted,
            "correct": predicted == F.col("survived"),
            "solo": PROTECTED_BY_GROUP.size == 1,
        }
    )


def apply_override_leave_one_out(members: DataFrame) -> DataFrame:
    """Add ``hybrid_pred`` by applying the two-way override to ``original``, using leave-one-out evidence."""
    evidence_df = with_group_totals(members, members, PROTECTED_BY_GROUP)
    return apply_override(
        evidence_df.withColumns(build_two_way_override(PROTECTED_BY_GROUP.others)),
        "hybrid_pred",
    )


def apply_override_by_fold(members: DataFrame) -> DataFrame:
    """Like :func:`apply_override_leave_one_out`, but per repeat in ``folds`` and using out-of-fold evidence."""
    evidence_df = with_fold_evidence(members)
    return apply_override(
        evidence_df.withColumns(
            build_two_way_override(PROTECTED_BY_GROUP.other_folds())
        ),
        "hybrid_pred",
    )


def with_fold_evidence(members: DataFrame) -> DataFrame:
    """Return one row per member and repeat, with the totals that ``PROTECTED_BY_GROUP.other_folds()`` needs."""
    return explode_repeats(
        PROTECTED_BY_GROUP.attach(
            members, PROTECTED_BY_GROUP.totals(members, make_fold_splits())
        )
    )


def _build_negative_overrides(passengers: DataFrame, is_family: Column) -> DataFrame:
    flagged_df = passengers.withColumn("protected", protected.by_title_or_age())
    # The totals have one row per surname and class, so window partitions stay tiny even for common surnames.
    surname_window = Window.partitionBy("surname_key")
    family_totals = PROTECTED_BY_SURNAME_CLASS.totals(flagged_df).withColumns(
        {
            "bearers": F.sum(PROTECTED_BY_SURNAME_CLASS.size).over(surname_window),
            "train_bearers": F.sum(PROTECTED_BY_SURNAME_CLASS.labelled).over(
                surname_window
            ),
        }
    )
    ticket_evidence = PROTECTED_BY_TICKET.everyone
    family_evidence = PROTECTED_BY_SURNAME_CLASS.everyone
    ticket_died = ticket_evidence.all_died
    family_died = is_family & family_evidence.all_died
    # Only protected passengers provide evidence or can be overridden, so filter out the rest before the joins.
    ticket_df = unlabelled_with_group_totals(
        flagged_df.where("protected"), PROTECTED_BY_TICKET.where(ticket_died)
    )
    evidence_df = PROTECTED_BY_SURNAME_CLASS.where(family_died).attach(
        ticket_df, family_totals
    )
    overrides_df = evidence_df.withColumns(
        {
            "forced": F.when(ticket_died | family_died, 0),
            "rule": F.when(ticket_died, "ticket").when(family_died, "surname"),
            "evidence_count": F.when(ticket_died, ticket_evidence.count)
            .when(family_died, family_evidence.count)
            .otherwise(0),
        }
    )
    unprotected_df = flagged_df.where(is_test() & ~F.col("protected")).withColumn(
        "evidence_count", F.lit(0)
    )
    return overrides_df.unionByName(unprotected_df, allowMissingColumns=True)
