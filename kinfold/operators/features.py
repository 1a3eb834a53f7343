"""Feature set definitions and the transformations that turn raw passengers into model input.

Each ``build_*_features`` function keeps the passenger columns, imputes missing ages, fares and ports,
and adds its features. Spark prunes any columns that the caller does not select.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions import text
from kinfold.functions.traits import CHILD_AGE, to_indicator, is_train, sex_pclass
from kinfold.operators.categories import with_common_prefix
from kinfold.operators.evidence import with_group_totals
from kinfold.operators.groups import (
    EXACT_SURNAME_GROUPING,
    FAMILY_GROUPING,
    SURNAME_GROUPING,
    TICKET_GROUPING,
    build_any_other_signals,
    get_surname_evidence,
    survival_rate,
)
from kinfold.operators.imputation import (
    AGE_BY_LEVELS,
    AGE_BY_TITLE,
    FARE_BY_CLASS,
    mode_subquery,
    impute_with_medians,
    impute_with_train_medians,
    fit_train_medians,
)
from kinfold.sources.workspace import materialize

# Age thresholds for the indicator features, and the default for a missing embarkation port.
YOUNG_CHILD_AGE = 12
YOUNG_ADULT_AGE = 30
SENIOR_AGE = 60
DEFAULT_PORT = "S"

CATEGORICAL = ("sex", "embarked", "title_group", "deck", "ticket_prefix")
DEFAULT_MEDIAN_FILLS = (AGE_BY_LEVELS, FARE_BY_CLASS)


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature names, in column order."""

    names: tuple[str, ...]

    @classmethod
    def of(cls, names: str) -> "FeatureSet":
        """Create a feature set from whitespace-separated ``names``."""
        return cls(tuple(names.split()))

    @property
    def categorical(self) -> list[str]:
        """The categorical features, which are one-hot encoded."""
        return [name for name in self.names if name in CATEGORICAL]

    @property
    def numeric(self) -> list[str]:
        """The numeric features, which are scaled."""
        return [name for name in self.names if name not in CATEGORICAL]

    def without(self, *names: str) -> "FeatureSet":
        """Return a copy of this feature set excluding ``names``."""
        return FeatureSet(tuple(name for name in self.names if name not in names))


BASIC_FEATURE_SET = FeatureSet.of(
    "pclass sex age sibsp parch log_fare log_fare_per_person embarked title_group deck family_size "
    "max_group_size group_survival is_child is_senior is_alone"
)
GROUPED_FEATURE_SET = FeatureSet.of(
    "pclass sex age sibsp parch log_fare log_fare_per_person embarked title_group deck ticket_prefix "
    "family_size ticket_size group_survival has_cabin is_child is_young_adult is_alone small_family "
    "sex_pclass age_pclass"
)
CORE_FEATURE_SET = FeatureSet.of(
    "pclass sex log_fare_per_person title_group deck family_size is_child sex_pclass group_survival"
)
ANY_OTHER_FEATURE_SET = FeatureSet.of(
    "pclass sex age sibsp parch log_fare log_fare_per_person embarked title_group deck ticket_prefix "
    "family_size ticket_size has_cabin is_child is_alone small_family sex_pclass age_pclass "
    "family_signal ticket_signal combined_signal"
)
PERSONAL_FEATURE_SET = FeatureSet.of(
    "sex embarked title_group deck age sibsp parch log_fare family_size has_cabin is_alone small_family "
    "sex_pclass age_pclass"
)
AGE_PREDICTORS = FeatureSet.of("pclass sex title_group sibsp parch fare")


@dataclass(frozen=True)
class CoreState:
    """The fitted state of the core features, held as tables that can be saved and loaded."""

    medians: DataFrame
    ticket_totals: DataFrame
    surname_totals: DataFrame

    @classmethod
    def fit(cls, passengers: DataFrame) -> "CoreState":
        """Fit the imputation medians on the train split and compute group totals over both splits."""
        medians = fit_train_medians(passengers, DEFAULT_MEDIAN_FILLS)
        return cls(
            medians,
            TICKET_GROUPING.totals(passengers),
            SURNAME_GROUPING.totals(passengers),
        )

    def transform(self, passengers: DataFrame) -> DataFrame:
        """Build the core features from the fitted state, without refitting."""
        df = impute_with_medians(passengers, self.medians, DEFAULT_MEDIAN_FILLS)
        df = SURNAME_GROUPING.attach(
            TICKET_GROUPING.attach(df, self.ticket_totals), self.surname_totals
        )
        evidence = TICKET_GROUPING.others.or_else(get_surname_evidence())
        return df.withColumns(
            _derived_feature_columns() | {"group_survival": survival_rate(evidence)}
        )


def materialize_model_input(
    df: DataFrame, features: FeatureSet, *extra_cols: str
) -> DataFrame:
    """Materialize the id, split, label, ``features`` and ``extra_cols`` for reuse by downstream steps."""
    columns = dict.fromkeys(
        ("passenger_id", "split", "survived", *features.names, *extra_cols)
    )
    return materialize(df.select(*columns), "features")


def build_basic_features(passengers: DataFrame) -> DataFrame:
    """Build ``BASIC_FEATURE_SET``. Group survival uses the ticket only, and ``is_child`` means under 12."""
    df = with_group_totals(
        impute_with_train_medians(passengers, DEFAULT_MEDIAN_FILLS),
        passengers,
        TICKET_GROUPING,
    )
    overrides = {
        "embarked": _fill_port_with_mode(passengers),
        "group_survival": survival_rate(TICKET_GROUPING.others),
        "is_child": to_indicator(F.col("age") < YOUNG_CHILD_AGE),
    }
    return df.withColumns(_derived_feature_columns() | overrides)


def build_core_features(passengers: DataFrame) -> DataFrame:
    """Build ``CORE_FEATURE_SET``. Group survival uses the ticket and falls back to the surname."""
    return CoreState.fit(passengers).transform(passengers)


def build_personal_features(passengers: DataFrame, medians: DataFrame) -> DataFrame:
    """Build ``PERSONAL_FEATURE_SET``, imputing from ``medians``. No group-level features are added."""
    df = impute_with_medians(passengers, medians, DEFAULT_MEDIAN_FILLS)
    return df.withColumns(
        _personal_feature_columns() | {"embarked": _fill_port_with_mode(passengers)}
    )


def build_grouped_features(passengers: DataFrame) -> DataFrame:
    """Build ``GROUPED_FEATURE_SET``: the core features plus the port, common ticket prefixes and more indicators."""
    df = with_common_prefix(build_core_features(passengers), passengers)
    return df.withColumn("embarked", _fill_port_with_mode(passengers))


def build_any_other_features(passengers: DataFrame) -> DataFrame:
    """Build ``ANY_OTHER_FEATURE_SET``, which uses any-survivor signals instead of survival rates.

    Families are grouped before fares are imputed.
    """
    fills = (AGE_BY_TITLE, FARE_BY_CLASS)
    df = with_common_prefix(
        with_group_totals(passengers, passengers, FAMILY_GROUPING, TICKET_GROUPING),
        passengers,
    )
    df = impute_with_medians(df, fit_train_medians(passengers, fills), fills)
    return df.withColumns(
        _derived_feature_columns() | build_any_other_signals()
    ).fillna({"embarked": DEFAULT_PORT})


def build_learned_age_features(
    passengers: DataFrame, age_imputed_df: DataFrame
) -> DataFrame:
    """Build ``GROUPED_FEATURE_SET`` for ``age_imputed_df``, the passengers with model-imputed ages.

    Deck, ticket prefix and surname categories are not merged.
    """
    overrides = {
        "embarked": _fill_port_with_mode(passengers),
        "deck": text.deck(F.col("cabin"), keep_top_deck=True),
        "ticket_prefix": F.col("raw_prefix"),
        "group_survival": survival_rate(
            TICKET_GROUPING.others.or_else(get_surname_evidence(EXACT_SURNAME_GROUPING))
        ),
    }
    return with_group_totals(
        age_imputed_df, passengers, TICKET_GROUPING, EXACT_SURNAME_GROUPING
    ).withColumns(_derived_feature_columns() | overrides)


def _fill_port_with_mode(passengers: DataFrame) -> Column:
    return F.coalesce(
        "embarked", mode_subquery(passengers.where(is_train()), "embarked")
    )


def _personal_feature_columns() -> dict[str, Column]:
    age = F.col("age")
    family_size = F.col("family_size")
    return {
        "log_fare": F.log1p("fare"),
        "has_cabin": to_indicator(F.col("cabin").isNotNull()),
        "is_child": to_indicator(age < CHILD_AGE),
        "is_young_adult": to_indicator((age >= CHILD_AGE) & (age < YOUNG_ADULT_AGE)),
        "is_senior": to_indicator(age > SENIOR_AGE),
        "is_alone": to_indicator(family_size == 1),
        "small_family": to_indicator(family_size.between(2, 4)),
        "sex_pclass": sex_pclass(),
        "age_pclass": age * F.col("pclass"),
    }


def _derived_feature_columns() -> dict[str, Column]:
    return _personal_feature_columns() | {
        # The fare is the total for all passengers on the ticket.
        "log_fare_per_person": F.log1p(F.try_divide("fare", "ticket_size")),
        "max_group_size": F.greatest("ticket_size", "family_size"),
    }
