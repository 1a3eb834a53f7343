"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword. Each bit has a naive Bayes classifier over character n-grams that separates the languages
with a 1 in that position from the rest. Decoding is loss-weighted (Escalera, Pujol and Radeva, TPAMI 2010): for each
language, a bit is weighted by its classifier's accuracy on that language's training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    CodePointBuffer,
    to_list_array,
    rebatch_by_bytes,
    to_struct_array,
)
from kinfold.llm.frames import (
    is_sampled,
    map_batches,
    text,
    text_udf,
    with_struct_fields,
)
from kinfold.sources.workspace import materialize, release

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
HASH_BITS = 17
# Extra zero-weight bucket for n-grams that would run past the end of their text.
NULL_NGRAM_BUCKET = 2**HASH_BITS
# Minimum probability assumed for every n-gram in every language.
PROBABILITY_FLOOR = 1e-6
# A margin is the per-character log-likelihood ratio, smoothed by adding this many neutral characters to the length.
LENGTH_SMOOTHING_CHARS = 4
# Up to this many languages, use the exhaustive code, which has one bit per binary split of the languages.
MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identification model.

    ``codes`` (+1 or -1) and ``trust`` (the decoding weights) have shape (languages, bits); ``weights`` has shape
    (bits, n-gram buckets). ``alphabet`` holds the code points seen in training, or None with fewer than two languages.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    alphabet: np.ndarray | None = None

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest codeword index and its relative loss reduction over the runner-up."""
        if len(self.languages) < 2:
            return np.zeros(len(margins), dtype=np.intp), np.full(
                len(margins), float(len(self.languages))
            )
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codes == sign)).T
            for sign in (1, -1)
        )
        best_loss, runner_up_loss = np.partition(losses, 1, axis=1)[:, :2].T
        return losses.argmin(axis=1), 1 - best_loss / runner_up_loss


def fit_language_model(
    documents: DataFrame, documents_per_language: int = 5_000, max_languages: int = 200
) -> LanguageModel:
    """Fit a model on the ``max_languages`` most frequent values of ``lang``.

    Samples about ``documents_per_language`` texts per language. Rows whose ``lang`` is null or 'und' are ignored.
    """
    doc_counts = (
        documents.where(F.col("lang") != UNDETERMINED_LANGUAGE).groupBy("lang").count()
    )
    doc_counts = dict(doc_counts.orderBy(F.desc("count"), "lang").take(max_languages))
    codes = generate_codewords(len(doc_counts))
    if not codes.size:
        return LanguageModel(
            list(doc_counts), codes, np.empty((0, NULL_NGRAM_BUCKET + 1)), codes
        )

    lang_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    fraction = F.get(
        F.lit([documents_per_language / count for count in doc_counts.values()]),
        lang_index,
    )
    sample = materialize(
        documents.where(is_sampled(fraction)).select(
            text(), lang_index.alias("language")
        ),
        "sample",
    )
    weights, alphabet = _fit_bit_classifiers(sample, codes)
    accuracies = _compute_bit_accuracies(sample, codes, weights)
    release(sample)
    return LanguageModel(
        list(doc_counts),
        codes,
        weights,
        accuracies / accuracies.sum(axis=1, keepdims=True),
        alphabet,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``, based only on each row's ``text``.

    A text is ambiguous if its score is below ``min_score``, because a second codeword is almost as close or few of its
    letters were seen in training. Ties go to the more frequent language. A text that is null or has no letters gets
    'und' with score 0. Such texts and ambiguous ones are rejected. A model with no languages predicts 'und' for every
    text but rejects only those without letters.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return with_struct_fields(
        documents,
        text_udf(partial(_predict_language_batch, broadcast_model, min_score), schema)(
            text()
        ),
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return one codeword of +1 and -1 values per language.

    Uses the exhaustive code for a small number of languages, otherwise the best of several random dense codes.
    """
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**n_languages // 2)
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _fit_bit_classifiers(
    sample: DataFrame, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's log-likelihood ratio per n-gram bucket, and the alphabet.

    Languages on the same side of a split are weighted equally.
    """
    partial_counts = map_batches(sample, _count_ngrams, "cell bigint, count bigint")
    cells, totals = map(
        np.asarray, partial_counts.groupBy("cell").sum("count").toArrow().columns
    )
    counts = np.zeros((len(codes), NULL_NGRAM_BUCKET + 1), dtype=np.float32)
    counts.flat[cells[cells >= 0]] = totals[cells >= 0]
    counts[:, NULL_NGRAM_BUCKET] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    p_pos, p_neg = (
        ((codes == sign) / (codes == sign).sum(axis=0)).astype(np.float32).T @ counts
        for sign in (1, -1)
    )
    return (
        np.log((p_pos + PROBABILITY_FLOOR) / (p_neg + PROBABILITY_FLOOR)),
        -cells[cells < 0],
    )


def _compute_bit_accuracies(
    sample: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the smoothed accuracy of each bit's classifier on each language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        margins = _compute_margins(
            broadcast_weights.value, CodePointBuffer(texts, np.strings.isalpha)
        )
        return to_list_array(margins.ravel(), np.full(len(texts), margins.shape[1]))

    bits = sample.select(
        "language",
        F.posexplode(text_udf(score_batch, "array<double>")("text")).alias(
            "bit", "margin"
        ),
    )
    votes = bits.groupBy("language", "bit").agg(
        F.sum(F.signum("margin")) / (F.count("*") + 2)
    )
    mean_votes = np.zeros(codes.shape)
    for lang_index, bit, mean_vote in votes.collect():
        mean_votes[lang_index, bit] = mean_vote
    return (1 + codes * mean_votes) / 2


def _hash_ngrams(letters: CodePointBuffer) -> Iterator[np.ndarray]:
    """Yield, for each n-gram order, the hash bucket of the n-gram starting at each position."""
    for order in NGRAM_ORDERS:
        buckets = letters.gram_hashes(order, HASH_BITS)
        buckets[np.maximum(letters.offsets[1:, None] - np.arange(1, order), 0)] = (
            NULL_NGRAM_BUCKET
        )
        yield buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts per language and n-gram bucket, plus code point counts keyed by the negated code point."""
    for batch in rebatch_by_bytes(batches):
        letters = CodePointBuffer(batch["text"], np.strings.isalpha)
        row_offsets = np.repeat(
            batch["language"].to_numpy() * (NULL_NGRAM_BUCKET + 1),
            np.diff(letters.offsets),
        )
        ngram_cells = [
            row_offsets + buckets.astype(np.int32) for buckets in _hash_ngrams(letters)
        ]
        cells, counts = np.unique(
            np.concatenate([*ngram_cells, -letters.points.astype(np.int32)]),
            return_counts=True,
        )
        yield pa.record_batch({"cell": cells.astype(np.int64), "count": counts})


def _compute_margins(weights: np.ndarray, letters: CodePointBuffer) -> np.ndarray:
    sums = np.zeros((len(letters.offsets) - 1, len(weights)))
    for buckets in _hash_ngrams(letters):
        for bit, bit_weights in enumerate(weights):
            sums[:, bit] += np.add.reduceat(
                bit_weights.take(buckets), letters.offsets[:-1]
            )
    return sums / (np.diff(letters.offsets)[:, None] + LENGTH_SMOOTHING_CHARS)


def _predict_language_batch(
    shared: Broadcast, min_score: float, texts: pa.Array
) -> pa.Array:
    model = shared.value
    letters = CodePointBuffer(texts, np.strings.isalpha)
    nearest, score = model.decode(_compute_margins(model.weights, letters))
    if model.alphabet is not None:
        n_in_alphabet = np.add.reduceat(
            np.isin(letters.points, model.alphabet),
            letters.offsets[:-1],
            dtype=np.int64,
        )
        score *= n_in_alphabet / np.diff(letters.offsets)
    has_letters = np.diff(letters.offsets) > 1
    ambiguous = has_letters & (score < min_score) & (len(model.languages) > 1)
    labels = pa.array([*model.languages, UNDETERMINED_LANGUAGE]).take(
        np.where(has_letters, nearest, len(model.languages))
    )
    return to_struct_array(
        lang_pred=labels,
        score=score * has_letters,
        ambiguous=ambiguous,
        rejected=ambiguous | ~has_letters,
    )
