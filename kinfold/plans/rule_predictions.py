"""Rule-based prediction jobs: predict survival for women and boys unless group evidence overrides the default."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import protected
from kinfold.operators.evidence import (
    NEUTRAL_SURVIVAL_RATE,
    first_evidence_source,
    unlabelled_with_group_totals,
)
from kinfold.operators.groups import (
    FAMILY_GROUPING,
    TICKET_GROUPING,
    build_any_other_signals,
)
from kinfold.operators.metrics import (
    count_prediction_changes,
    compute_class_distribution,
)
from kinfold.operators.rules import (
    PROTECTED_BY_EXACT_SURNAME,
    PROTECTED_BY_TICKET,
    predict_rule_only,
    with_evidence,
)
from kinfold.sources.outputs import JobOutput
from kinfold.sources.tables import read_passengers


def predict_group_rule_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival from unanimous group outcomes, identifying boys by 'Master' anywhere in the name.

    Serves as a baseline for the models. Uses ticket evidence if there is any and falls back to surname evidence.
    Returns one row per test passenger; ``flipped`` is true where the group evidence overrode the default prediction.
    Writes ``predictions`` and ``report``.
    """
    output = JobOutput(spark, "predict_group_rule_by_name", output_dir)
    return _predict_with_group_rule(
        read_passengers(spark, data_dir), protected.by_name(), output
    )


def predict_group_rule_by_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival from unanimous group outcomes, identifying boys by the title 'Master'.

    Same as ``predict_group_rule_by_name``, except that a surname such as 'Masters' does not match.
    """
    output = JobOutput(spark, "predict_group_rule_by_title", output_dir)
    return _predict_with_group_rule(
        read_passengers(spark, data_dir), protected.by_title(), output
    )


def predict_any_other_rule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict survival if any labelled passenger in the same family or ticket group survived.

    Falls back to sex and title when neither group has a labelled member. Returns one row per test passenger,
    including the ``group_signal`` used. Writes ``predictions`` and ``report``.
    """
    signals = unlabelled_with_group_totals(
        read_passengers(spark, data_dir), FAMILY_GROUPING, TICKET_GROUPING
    ).select(
        "passenger_id",
        build_any_other_signals()["two_pass_signal"].alias("group_signal"),
        protected.by_title().alias("protected"),
    )
    signal = F.col("group_signal")
    prediction = F.when(signal == NEUTRAL_SURVIVAL_RATE, F.col("protected")).otherwise(
        signal == 1
    )

    output = JobOutput(spark, "predict_any_other_rule", output_dir)
    result = output.write_table(
        "result", signals.withColumn("survived", prediction.cast("int"))
    )
    output.publish(result, predictions=compute_class_distribution(result))
    return result


def _predict_with_group_rule(
    passengers: DataFrame, is_protected: Column, output: JobOutput
) -> DataFrame:
    ticket_evidence = PROTECTED_BY_TICKET.everyone
    surname_evidence = PROTECTED_BY_EXACT_SURNAME.everyone
    evidence = ticket_evidence.or_else(surname_evidence)
    default_prediction = F.col("protected").cast("int")
    prediction = predict_rule_only(evidence)
    result = output.write_table(
        "result",
        with_evidence(
            passengers, is_protected, PROTECTED_BY_TICKET, PROTECTED_BY_EXACT_SURNAME
        ).select(
            "passenger_id",
            "protected",
            first_evidence_source(
                ticket=ticket_evidence, surname=surname_evidence
            ).alias("source"),
            evidence.rate.alias("group_rate"),
            prediction.alias("survived"),
            (prediction != default_prediction).alias("flipped"),
        ),
    )
    flip_counts = count_prediction_changes(
        result.withColumn("by_default", default_prediction), "by_default", "survived"
    )
    output.publish(
        result, flips=flip_counts, predictions=compute_class_distribution(result)
    )
    return result
