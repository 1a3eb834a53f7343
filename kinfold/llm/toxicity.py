"""Toxicity scoring with weak supervision.

Labelling functions (lexicons and regex patterns) vote on every document. A label model estimates their reliability
from their agreement and converts the votes into probabilistic labels. A logistic regression trained on those labels
generalises to terms that no labelling function covers. Gold labels are optional: they are used to mine lexicons for
any language and to anchor the label model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import to_list_array, rebatch_by_bytes
from kinfold.llm.frames import bounded_sample, split_by_id_filter, text, text_udf
from kinfold.llm.label_model import LabelModel, fit_label_model
from kinfold.llm.voters import WILDCARD, Lexicon, TermIndex, LabellingFunctions
from kinfold.sources.workspace import materialize, release

# Mined terms are split round-robin into this many lexicons. The full list also votes at each frequency threshold.
NUM_MINED_LEXICONS = 5
MINED_LEXICON_SHARES = (0.001, 0.005)
MAX_TERMS = 4_096
# Batch size for term counting, and the cap on a term's count per document.
COUNT_BATCH_BYTES = 4 * 2**20
MAX_REPEATS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier ``weights`` for the log counts of ``terms``, with the labelling functions and label model used."""

    voters: LabellingFunctions
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    voters: LabellingFunctions = LabellingFunctions(),
    sample_documents: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents``. ``labels`` marks any subset of them as ``toxic`` (1) or not (0).

    Votes are counted over all documents. Lexicons are mined from about ``sample_documents`` gold-labelled documents,
    and the classifier is trained on a sample of the same size labelled by the label model. Labels with nulls or with
    no matching document are ignored, and conflicting labels resolve to 1. Without any training signal, every text
    scores near 0.
    """
    texts = documents.select("doc_id", text())
    gold_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    gold_labels = materialize(
        gold_labels.agg(F.max(F.col("toxic") > 0).cast("double").alias("toxic")),
        "marks",
    )
    sampled_labels = bounded_sample(
        gold_labels.withColumn("text", F.lit("")), sample_documents
    ).drop("text")
    labelled_texts, _ = split_by_id_filter(texts, sampled_labels)
    labelled_texts = materialize(
        labelled_texts.join(sampled_labels, "doc_id")
        .select("text", "toxic")
        .distinct(),
        "marked",
    )
    voters = replace(
        voters, lexicons={**_mine_lexicons(labelled_texts), **voters.lexicons}
    )

    votes = text_udf(voters.votes, "bigint")("text")
    label_model = _fit_label_model_on_votes(
        texts.select("doc_id", votes.alias("votes")).join(
            gold_labels, "doc_id", "left"
        ),
        voters,
    )

    posterior = text_udf(partial(_compute_posteriors, voters, label_model), "double")(
        "text"
    )
    sample = (
        bounded_sample(texts, sample_documents)
        .join(gold_labels, "doc_id", "left")
        .select("text", "toxic")
        .distinct()
    )
    sample = materialize(
        sample.withColumn("toxic", F.coalesce("toxic", posterior)), "sample"
    )
    terms = [
        *_select_discriminative_terms(sample, min_precision=0.6, min_evidence=12),
        WILDCARD,
    ]
    masked_terms = _get_lexicon_terms(voters) if labelled_texts.isEmpty() else []
    weights, intercept = _fit_classifier(sample, terms, label_model.prior, masked_terms)
    release(gold_labels, labelled_texts, sample)
    return ToxicityModel(voters, label_model, terms, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic. Null or empty text is scored as having no known terms."""
    return documents.withColumn(
        "score", text_udf(partial(_score_texts, model), "double")(text())
    )


def _mine_lexicons(labelled_texts: DataFrame) -> dict[str, Lexicon]:
    """Build lexicons from the most discriminative term of each toxic document.

    Taking only one term per document excludes the rare but harmless words of a heavily duplicated toxic text.
    """
    candidates = _select_discriminative_terms(
        labelled_texts, min_precision=0.75, min_evidence=8
    )
    top_terms = labelled_texts.where(F.col("toxic") > 0).select(
        F.get(_extract_terms(candidates), 0).alias("term")
    )
    selected_terms = {row.term for row in top_terms.distinct().collect()}
    terms = [term for term in candidates if term in selected_terms]
    lexicons = {
        f"mined_above_{share}": Lexicon(terms, 2, share)
        for share in MINED_LEXICON_SHARES
    }
    lexicons |= {
        f"mined_part_{part}": Lexicon(terms[part::NUM_MINED_LEXICONS])
        for part in range(NUM_MINED_LEXICONS)
    }
    return {name: lexicon for name, lexicon in lexicons.items() if lexicon.terms}


def _fit_label_model_on_votes(
    votes_df: DataFrame, voters: LabellingFunctions
) -> LabelModel:
    patterns = votes_df.groupBy("votes", "toxic").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes = voters.unpacked(patterns["votes"].to_numpy())
    initial_posteriors = np.where(
        votes[:, : len(voters.lexicons) or None].any(axis=1), 0.9, 0.01
    )
    return fit_label_model(
        votes,
        patterns["count"].to_numpy(),
        patterns["toxic"].to_numpy(),
        initial_posteriors,
    )


def _select_discriminative_terms(
    examples: DataFrame, min_precision: float, min_evidence: float
) -> list[str]:
    """Return the terms most indicative of toxicity by log-likelihood ratio, among those in multiple toxic texts."""
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, texts double, toxic double, total double"
    )
    term_counts = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    )
    precision = F.least(F.col("toxic") / F.col("total"), F.lit(1 - 1e-9))
    divergence = precision * F.log(precision / base_rate) + (1 - precision) * F.log(
        (1 - precision) / (1 - base_rate)
    )
    # Round so that floating-point summation order cannot break ties between terms with equal counts.
    evidence = F.round(F.col("total") * divergence, 4)
    candidates = term_counts.where(
        (F.col("texts") > 1.5)
        & (precision > max(min_precision, base_rate))
        & (evidence >= min_evidence)
    )
    return [
        row.term
        for row in candidates.orderBy(
            evidence.desc(), F.length("term").desc(), "term"
        ).take(MAX_TERMS)
    ]


def _get_lexicon_terms(voters: LabellingFunctions) -> list[str]:
    """Return all lexicon words and their stems."""
    words = [term for lexicon in voters.lexicons.values() for term in lexicon.terms]
    return sorted(
        {*words, *TermIndex(pa.array([" ".join(words)])).distinct().to_pylist()}
        - {WILDCARD}
    )


def _fit_classifier(
    sample: DataFrame, terms: list[str], prior: float, masked_terms: list[str]
) -> tuple[np.ndarray, float]:
    """Minimise expected log loss, with one example per bag of terms and class, weighted by its summed posteriors.

    When all labels come from the labelling functions, their own terms explain the labels fully and leave no signal for
    other terms. If ``masked_terms`` is given, each text is therefore added a second time with those terms removed.
    """
    if terms == [WILDCARD]:
        return np.zeros(1), math.log(prior / (1 - prior))
    terms_df = sample.select(_extract_terms(terms).alias("terms"), "toxic")
    if masked_terms:
        unmasked_terms = F.filter("terms", lambda term: ~term.isin(masked_terms))
        terms_df = terms_df.withColumn(
            "terms", F.explode(F.array("terms", unmasked_terms))
        )
    grouped = terms_df.groupBy("terms")
    class_weights = grouped.agg(
        F.array(F.sum(1 - F.col("toxic")), F.sum("toxic")).alias("sums")
    )
    examples = materialize(
        class_weights.select("terms", F.posexplode("sums").alias("label", "weight")),
        "examples",
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.05 / sample.count(),
        standardization=False,
        tol=1e-4,
    )
    classifier = estimator.fit(
        vectorizer.transform(examples.coalesce(examples.count() // 100_000 + 1))
    )
    release(examples)
    return classifier.coefficients.toArray(), classifier.intercept


def _extract_terms(terms: list[str]) -> Column:
    """Return the ``terms`` that occur in ``text``, in the given order, each repeated according to its log count."""

    def match_terms(texts: pa.Array) -> pa.Array:
        rows, term_ids = _repeat_by_log_count(texts, terms)
        return to_list_array(
            pa.array(terms, pa.string()).take(term_ids),
            np.bincount(rows, minlength=len(texts)),
        )

    return text_udf(match_terms, "array<string>")("text")


def _repeat_by_log_count(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    rows, term_ids, counts = TermIndex(texts).counts(terms)
    log_counts = np.frexp(counts)[1]
    return np.repeat(rows, log_counts), np.repeat(term_ids, log_counts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, COUNT_BATCH_BYTES):
        term_index = TermIndex(batch["text"])
        vocabulary = term_index.distinct()
        rows, term_ids, counts = term_index.counts(vocabulary)
        toxic = batch["toxic"].to_numpy()[rows]
        counts = np.minimum(counts, MAX_REPEATS)
        weights = {"texts": toxic, "toxic": toxic * counts, "total": counts}
        sums = {
            name: np.bincount(term_ids, weight).astype(float)
            for name, weight in weights.items()
        }
        yield pa.record_batch({"term": vocabulary, **sums})


def _compute_posteriors(
    voters: LabellingFunctions, label_model: LabelModel, texts: pa.Array
) -> pa.Array:
    return pa.array(
        label_model.posteriors(voters.unpacked(voters.votes(texts).to_numpy()))
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    rows, term_ids = _repeat_by_log_count(texts, model.terms)
    logits = model.intercept + np.bincount(
        rows, model.weights[term_ids], minlength=len(texts)
    )
    return pa.array(np.exp(-np.logaddexp(0, -logits)))
