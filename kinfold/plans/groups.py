"""Jobs that group passengers and target-encode the outcomes of other group members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import protected
from kinfold.functions.reshape import unpivot_values
from kinfold.functions.traits import is_train
from kinfold.operators.evidence import (
    Evidence,
    Grouping,
    first_evidence_source,
    with_group_totals,
)
from kinfold.operators.folds import (
    NUM_REPEATS,
    FoldSplit,
    make_fold_splits,
    explode_repeats,
)
from kinfold.operators.groups import (
    COMPOSITE_GROUPING,
    FAMILY_GROUPING,
    SURNAME_GROUPING,
    TICKET_GROUPING,
    build_any_other_signals,
    get_surname_evidence,
    survival_rate,
    with_group_id,
    with_travel_group,
)
from kinfold.operators.rules import (
    PROTECTED_BY_GROUP,
    prepare_group_members,
    with_fold_evidence,
)
from kinfold.sources.tables import (
    read_passengers_with_folds,
    read_folds,
    read_passengers,
    read_train_passengers,
)
from kinfold.sources.workspace import materialize


def group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger to a ticket or family group, and compute group sizes and fare per person.

    Passengers are grouped by ticket if it is shared, otherwise by surname, class and port. Sizes include both
    splits.
    """
    members = with_group_id(read_passengers(spark, data_dir))
    return with_group_totals(members, members, COMPOSITE_GROUPING).select(
        "passenger_id",
        "split",
        F.col("booking_size").alias("ticket_size"),
        "group_id",
        "group_size",
        "family_size",
        F.greatest("booking_size", "family_size").alias("max_group_size"),
        (F.col("fare") / F.col("booking_size")).alias("fare_per_person"),
    )


def group_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's leave-one-out survival rate by ticket, falling back to surname.

    The passenger's own label is excluded, so the result can be used as a training feature.
    """
    passengers = read_passengers(spark, data_dir)
    ticket_evidence = TICKET_GROUPING.others
    surname_evidence = get_surname_evidence()
    evidence = ticket_evidence.or_else(surname_evidence)
    return with_group_totals(
        passengers, passengers, TICKET_GROUPING, SURNAME_GROUPING
    ).select(
        "passenger_id",
        "split",
        first_evidence_source(ticket=ticket_evidence, surname=surname_evidence).alias(
            "source"
        ),
        evidence.count.alias("evidence_count"),
        survival_rate(evidence).alias("group_survival"),
    )


def any_other_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute family, ticket and combined signals indicating whether any other group member survived.

    A signal is 1 if any other member survived, 0 if all died and 0.5 if no other member is labelled. A family
    consists of passengers with the same surname and fare.
    """
    passengers = read_passengers(spark, data_dir)
    signals = [signal.alias(name) for name, signal in build_any_other_signals().items()]
    return with_group_totals(
        passengers, passengers, FAMILY_GROUPING, TICKET_GROUPING
    ).select("passenger_id", *signals)


def group_evidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by ticket, by surname and by surname and class, and report whether they are unanimous.

    Returns one row per ``kind`` and ``group_key`` in the training set. ``verdict`` summarizes the outcomes of
    the group's women and children and drives the correction rules.
    """
    group_keys = {
        "ticket": F.col("ticket"),
        "surname": F.col("surname_key"),
        "surname_class": F.concat_ws("|", "surname_key", "pclass"),
    }
    protected_label = F.when(protected.by_title_or_age(), F.col("survived"))
    members = read_train_passengers(spark, data_dir).withColumn(
        "witnessed", protected_label
    )
    groups = members.select(
        "*", unpivot_values("kind", "group_key", group_keys)
    ).groupBy("kind", "group_key")
    totals = groups.agg(
        F.count("*").alias("members"),
        F.avg("survived").alias("survival_rate"),
        F.count("witnessed").alias("protected_count"),
        F.count_if(F.col("witnessed") == 1).alias("protected_survivors"),
    )
    evidence = Evidence(F.col("protected_count"), F.col("protected_survivors"))
    return totals.withColumns(
        {"protected_rate": evidence.rate, "verdict": evidence.verdict}
    )


def fold_safe_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold count and survival rate of women and children in each held-out passenger's group.

    This matches the evidence available to a rule for unseen passengers. Returns one row per passenger and
    repeat of the stored folds.
    """
    train = prepare_group_members(read_passengers(spark, data_dir)).where(is_train())
    members = train.select("passenger_id", "survived", "group_id", "protected")
    members_with_folds = materialize(
        members.join(read_folds(spark, data_dir), "passenger_id"), "members"
    )
    evidence = PROTECTED_BY_GROUP.other_folds()
    return with_fold_evidence(members_with_folds).select(
        "passenger_id",
        "repeat_no",
        "fold_no",
        "group_id",
        evidence.count.alias("evidence_count"),
        evidence.rate.alias("evidence_rate"),
    )


def fold_safe_group_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold and leave-one-out group survival rates side by side.

    Leave-one-out excludes a passenger's own label but not the other labels in the same fold. The difference
    between the two columns shows the target leakage in cross-validation.
    """
    columns = ("passenger_id", "survived", "folds", "ticket", "surname", "surname_key")
    df = members = materialize(
        read_passengers_with_folds(spark, data_dir).select(*columns), "members"
    )

    def join_group_totals(input_df: DataFrame, grouping: Grouping) -> DataFrame:
        # Single-member groups have no other labels to use, so they need no totals.
        return grouping.where(grouping.size > 1).attach(
            input_df, grouping.totals(members, make_fold_splits())
        )

    df = join_group_totals(
        _compute_ticket_evidence(join_group_totals(df, TICKET_GROUPING)),
        SURNAME_GROUPING,
    )
    # The surname is only checked for emptiness. Using its key instead keeps the column out of both shuffles.
    df = df.withColumn("surname", F.col("surname_key"))
    ticket_loo = Evidence(F.col("mates"), F.col("survivors"))
    ticket_oof = Evidence(
        _select_repeat_column("mates"), _select_repeat_column("survivors")
    )
    raw_surname_oof = SURNAME_GROUPING.other_folds()
    surname_oof = raw_surname_oof.only_if(
        (F.col("surname") != "") & (raw_surname_oof.count >= 2)
    )
    return explode_repeats(df).select(
        "passenger_id",
        "repeat_no",
        "fold_no",
        first_evidence_source(ticket=ticket_oof, surname=surname_oof).alias("source"),
        survival_rate(ticket_oof.or_else(surname_oof)).alias("fold_safe"),
        survival_rate(ticket_loo.or_else(get_surname_evidence())).alias(
            "leave_one_out"
        ),
    )


def linked_travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find travel groups and compute each passenger's leave-one-out survival rate within their group.

    A travel group is a connected component of passengers linked by ticket or family, so it can span several
    tickets and surnames. Returns one row per passenger; ``group_root`` is the group's smallest passenger ID.
    """
    grouped = with_travel_group(read_passengers(spark, data_dir))
    members = materialize(
        grouped.select("passenger_id", "survived", "travel_group"), "members"
    )
    travel_grouping = Grouping("group", ("travel_group",))
    totals = travel_grouping.totals(members, root=F.min("passenger_id"))
    return travel_grouping.attach(members, totals).select(
        "passenger_id",
        "group_root",
        "group_size",
        travel_grouping.others.count.alias("evidence_count"),
        survival_rate(travel_grouping.others).alias("group_survival"),
    )


def _compute_ticket_evidence(df: DataFrame) -> DataFrame:
    """Reduce per-fold ticket totals to each passenger's ``mates`` and ``survivors`` counts, overall and per repeat.

    The surname is only a fallback, so ``surname_key`` is set to null for passengers with ticket evidence in
    every repeat.
    """
    evidence_by_repeat = [
        TICKET_GROUPING.other_folds(fit=FoldSplit(repeat, F.get("folds", repeat)))
        for repeat in range(NUM_REPEATS)
    ]
    count_cols = [
        TICKET_GROUPING.others.count.alias("mates"),
        TICKET_GROUPING.others.survivors.alias("survivors"),
    ]
    for repeat, evidence in enumerate(evidence_by_repeat):
        count_cols += [
            evidence.count.alias(f"mates_{repeat}"),
            evidence.survivors.alias(f"survivors_{repeat}"),
        ]
    needs_surname = (
        F.least(
            *[
                evidence.count
                for evidence in (TICKET_GROUPING.others, *evidence_by_repeat)
            ]
        )
        == 0
    )
    surname_key = F.when(needs_surname, F.col("surname_key")).alias("surname_key")
    return df.select("passenger_id", "folds", "survived", surname_key, *count_cols)


def _select_repeat_column(prefix: str) -> Column:
    """Select the ``<prefix>_<repeat>`` column that matches the row's ``repeat_no``."""
    return F.array(*[f"{prefix}_{repeat}" for repeat in range(NUM_REPEATS)])[
        F.col("repeat_no")
    ]
