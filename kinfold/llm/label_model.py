"""Generative label model for noisy, correlated labeling functions, or LFs (Ratner et al., NeurIPS 2016).

Given a document's latent class, each LF fires with its own probability, which may also depend on one other LF. The
dependencies are the strong edges of the maximum spanning tree over conditional mutual information (Chow and Liu, 1968),
so correlated LFs are not double-counted. The model is fitted to vote pattern counts, so its cost does not depend on the
corpus size.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-6
# Additive smoothing for each combination of class, LF pair and vote pair.
PSEUDO_COUNT = 0.05
# Minimum fraction of an LF's entropy that an edge must explain. A weaker edge may only reflect agreement on the class.
MIN_EXPLAINED = 0.1
# Weight of a labelled row relative to an unlabelled one (Nigam et al., 2000). Without it, unlabelled rows could
# outweigh the labels and misclassify a whole subgroup, such as the toxic documents of a low-resource language.
LABELLED_ROW_WEIGHT = 20


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``pairs[c, i, a, j, b]`` is the joint probability that LF ``i`` votes ``a`` and LF ``j`` votes ``b`` given class
    ``c``. ``prior`` is the prior probability of class 1. An LF with no dependency is its own parent in ``parents``.
    """

    prior: float
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """Firing rate of each LF in each class, with shape (classes, LFs)."""
        return _compute_marginals(self.pairs)[..., 1]

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each LF: the probability that it is correct when it fires."""
        false_positives, true_positives = self.rates * [[1 - self.prior], [self.prior]]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise within-class correlation of the LFs, excluding the correlation explained by the class."""
        class_covariances = (
            self.pairs[:, :, 1, :, 1] - self.rates[:, :, None] * self.rates[:, None, :]
        )
        covariances = np.average(
            class_covariances, axis=0, weights=[1 - self.prior, self.prior]
        )
        variances = np.average(
            self.rates * (1 - self.rates), axis=0, weights=[1 - self.prior, self.prior]
        )
        return covariances / np.sqrt(np.outer(variances, variances))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of binary ``votes``."""
        marginals = _compute_marginals(self.pairs)
        log_probs = np.log([[1 - self.prior], [self.prior]])
        for lf, parent in enumerate(self.parents):
            parent_prob = marginals[:, parent, votes[:, parent]]
            joint_prob = self.pairs[:, lf, :, parent, :][
                :, votes[:, lf], votes[:, parent]
            ]
            log_probs = log_probs + np.log(
                parent_prob if parent == lf else joint_prob / parent_prob
            )
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    """Fit the model by expectation maximisation (EM) to rows of binary ``votes`` weighted by ``counts``.

    ``labels`` holds each row's class, or NaN if it is unlabelled; all rows may be unlabelled. ``posteriors`` gives the
    initial probability of class 1 for the unlabelled rows.
    """
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * votes.shape[1])
        .astype(float)
    )
    counts = counts * np.where(np.isnan(labels), 1, LABELLED_ROW_WEIGHT)
    for _ in range(MAX_ITERATIONS):
        soft_labels = np.where(np.isnan(labels), posteriors, labels)
        pairs = (
            np.array(
                [
                    (one_hot.T * (counts * p)) @ one_hot
                    for p in (1 - soft_labels, soft_labels)
                ]
            )
            + PSEUDO_COUNT
        )
        pairs = pairs.reshape(2, votes.shape[1], 2, votes.shape[1], 2)
        pairs /= pairs.sum(axis=(2, 4), keepdims=True)
        prior = (counts @ soft_labels + PSEUDO_COUNT) / (counts.sum() + 1)
        model = LabelModel(
            prior,
            pairs,
            _build_dependency_tree(
                prior, pairs, is_anchored=not np.isnan(labels).all()
            ),
        )
        posteriors, prev_posteriors = model.posteriors(votes), posteriors
        if np.allclose(posteriors, prev_posteriors, atol=TOLERANCE):
            break
    return model


def _compute_marginals(pairs: np.ndarray) -> np.ndarray:
    return pairs[:, :, :, 0].sum(axis=-1)


def _build_dependency_tree(
    prior: float, pairs: np.ndarray, is_anchored: bool
) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree over class-conditional mutual information.

    Misclassified rows make LFs look correlated within a class. An edge would explain that correlation away and keep
    the rows misclassified. Edge weights therefore use the minimum across both classes, unless labelled rows anchor the
    fit (``is_anchored``).
    """
    marginals = _compute_marginals(pairs)
    mi_terms = pairs * np.log(
        pairs / (marginals[:, :, :, None, None] * marginals[:, None, None])
    )
    class_mi = mi_terms.sum(axis=(2, 4))
    mutual_info = (
        np.average(class_mi, axis=0, weights=[1 - prior, prior])
        if is_anchored
        else class_mi.min(axis=0)
    )
    parents = np.zeros(len(mutual_info), dtype=np.intp)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        candidate_edges = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, lf = np.unravel_index(candidate_edges.argmax(), candidate_edges.shape)
        is_strong = (
            mutual_info[parent, lf]
            >= MIN_EXPLAINED * mutual_info.diagonal()[[parent, lf]].min()
        )
        parents[lf], in_tree[lf] = parent if is_strong else lf, True
    return parents
