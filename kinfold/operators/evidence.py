"""Leave-one-out and out-of-fold survival statistics for passenger groups.

Each group is aggregated once, and the contribution of the passenger (or of their whole fold) is
subtracted from the totals. This avoids a self-join, so the cost is linear in the group size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.traits import is_test
from kinfold.operators.folds import NUM_FOLDS, FoldSplit
from kinfold.operators.lookup import lookup, prune_lookup_table

# Default value of a group feature when the passenger's group has no observed outcomes.
NEUTRAL_SURVIVAL_RATE = 0.5


@dataclass(frozen=True)
class Evidence:
    """Counts of observed outcomes and survivors in a passenger's group. Neither is ever null."""

    count: Column
    survivors: Column

    @property
    def exists(self) -> Column:
        """Whether there is at least one observation."""
        return self.count > 0

    @property
    def rate(self) -> Column:
        """The observed survival rate, or null if there are no observations."""
        return F.try_divide(self.survivors, self.count)

    @property
    def all_died(self) -> Column:
        """Whether there are observations and every observed member died."""
        return self.exists & (self.survivors == 0)

    @property
    def all_survived(self) -> Column:
        """Whether there are observations and every observed member survived."""
        return self.exists & (self.survivors == self.count)

    @property
    def common_outcome(self) -> Column:
        """The outcome shared by all observed members, or null if there is none."""
        return F.when(self.all_died, 0).when(self.all_survived, 1)

    @property
    def any_survived(self) -> Column:
        """1 if any observed member survived, 0 if all died, or the neutral rate if there are no observations."""
        return (
            F.when(self.survivors > 0, 1.0)
            .when(self.exists, 0.0)
            .otherwise(NEUTRAL_SURVIVAL_RATE)
        )

    @property
    def verdict(self) -> Column:
        """The outcome category: 'none', 'all_died', 'all_survived' or 'mixed'."""
        return (
            F.when(self.all_died, "all_died")
            .when(self.all_survived, "all_survived")
            .when(self.exists, "mixed")
            .otherwise("none")
        )

    def only_if(self, condition: Column) -> "Evidence":
        """Return these counts where ``condition`` is true, and zero counts elsewhere."""
        return Evidence(
            *[
                F.when(condition, col).otherwise(0)
                for col in (self.count, self.survivors)
            ]
        )

    def or_else(self, fallback: "Evidence") -> "Evidence":
        """Return these counts if there are any observations, otherwise ``fallback``."""
        return self + fallback.only_if(~self.exists)

    def __add__(self, other: "Evidence") -> "Evidence":
        return Evidence(self.count + other.count, self.survivors + other.survivors)

    def __sub__(self, other: "Evidence") -> "Evidence":
        return Evidence(self.count - other.count, self.survivors - other.survivors)


@dataclass(frozen=True)
class Grouping:
    """A grouping of passengers by ``keys``, whose aggregate columns are prefixed with ``name``.

    Every labelled member counts as an observation, unless ``witness`` names a boolean column, in which
    case only those for whom it is true do. A passenger with a null key belongs to no group.
    """

    name: str
    keys: tuple[str, ...]
    witness: str | None = None
    label: str = "survived"

    def totals(
        self,
        passengers: DataFrame,
        fold_splits: Sequence[FoldSplit] = (),
        **extra_aggs: Column,
    ) -> DataFrame:
        """Aggregate to one row per group, including ``extra_aggs``. ``fold_splits`` adds counts per held-out fold."""
        outcome = self._witnessed_outcome()
        aggs = {
            "size": F.count("*"),
            "labelled": F.count(self.label),
            "witnesses": F.count(outcome),
            "survivors": F.count_if(outcome == 1),
            **extra_aggs,
        }
        if fold_splits:
            held_out = [
                F.when(F.col("folds")[split.repeat] == split.fold, outcome)
                for split in fold_splits
            ]
            aggs["fold_witnesses"] = F.array(
                *[F.count(fold_outcome) for fold_outcome in held_out]
            )
            aggs["fold_survivors"] = F.array(
                *[F.count_if(fold_outcome == 1) for fold_outcome in held_out]
            )
        aliased_aggs = [agg.alias(f"{self.name}_{name}") for name, agg in aggs.items()]
        return passengers.groupBy(*self.keys).agg(*aliased_aggs)

    def attach(self, df: DataFrame, totals: DataFrame) -> DataFrame:
        """Left-join ``totals`` to ``df`` on the group keys."""
        return lookup(df, totals, self.keys, f"{self.name}_size")

    def where(self, condition: Column) -> "Grouping":
        """Return a grouping that prunes totals before the join; groups that fail ``condition`` may get nulls."""
        return _FilteredGrouping(
            self.name, self.keys, self.witness, self.label, matters=condition
        )

    @property
    def size(self) -> Column:
        """The number of members, labelled or not."""
        return self._total("size")

    @property
    def labelled(self) -> Column:
        """The number of labelled members, regardless of the ``witness`` filter."""
        return self._total("labelled")

    @property
    def everyone(self) -> Evidence:
        """Counts over the whole group, including the passenger."""
        return Evidence(self._total("witnesses"), self._total("survivors"))

    @property
    def others(self) -> Evidence:
        """Leave-one-out counts: the whole group, excluding the passenger."""
        outcome = self._witnessed_outcome()
        own_counts = Evidence(
            outcome.isNotNull().cast("int"), F.coalesce(outcome, F.lit(0))
        )
        return (self.everyone - own_counts).only_if(self.size > 0)

    def other_folds(
        self, folds: int = NUM_FOLDS, fit: FoldSplit | None = None
    ) -> Evidence:
        """Return out-of-fold counts. Requires per-fold totals.

        The held-out fold comes from ``fit`` if given, otherwise from the ``repeat_no`` and ``fold_no`` columns.
        """
        repeat, fold = fit or (F.col("repeat_no"), F.col("fold_no"))
        split_index = repeat * folds + fold
        held_out_counts = [
            F.col(f"{self.name}_fold_{suffix}")[split_index]
            for suffix in ("witnesses", "survivors")
        ]
        return (self.everyone - Evidence(*held_out_counts)).only_if(self.size > 0)

    def fitted_others(self, fit: FoldSplit) -> Evidence:
        """Return leave-one-out counts over the training folds of ``fit``."""
        in_training_folds = F.col("folds")[fit.repeat] != fit.fold
        return self.other_folds(fit=fit) - (self.everyone - self.others).only_if(
            in_training_folds
        )

    def _witnessed_outcome(self) -> Column:
        return (
            F.when(F.col(self.witness), F.col(self.label))
            if self.witness
            else F.col(self.label)
        )

    def _total(self, name: str) -> Column:
        return F.coalesce(F.col(f"{self.name}_{name}"), F.lit(0))


@dataclass(frozen=True, kw_only=True)
class _FilteredGrouping(Grouping):
    matters: Column

    def attach(self, df: DataFrame, totals: DataFrame) -> DataFrame:
        return super().attach(
            df, prune_lookup_table(totals, self.matters, f"{self.name}_size")
        )


def with_group_totals(
    df: DataFrame, passengers: DataFrame, *groupings: Grouping
) -> DataFrame:
    """Aggregate ``passengers`` by each grouping and join the totals to ``df``."""
    for grouping in groupings:
        df = grouping.attach(df, grouping.totals(passengers))
    return df


def unlabelled_with_group_totals(
    passengers: DataFrame, *groupings: Grouping
) -> DataFrame:
    """Like :func:`with_group_totals`, for test passengers only. Fully labelled groups are dropped before the joins."""
    test_df = passengers.where(is_test())
    for grouping in groupings:
        test_df = grouping.attach(
            test_df,
            grouping.totals(passengers).where(grouping.size > grouping.labelled),
        )
    return test_df


def first_evidence_source(**sources: Evidence) -> Column:
    """Return the name of the first source that has any observations, or 'none'."""
    return F.coalesce(
        *[F.when(evidence.exists, name) for name, evidence in sources.items()],
        F.lit("none"),
    )
