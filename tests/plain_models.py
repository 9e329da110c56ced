"""Naive reference implementations of topic inference and Ward clustering."""

import math
from collections import Counter

import numpy as np

from tests.plain_text import words
from tests.support import DataFolder

log_gamma = np.vectorize(math.lgamma)


def digamma(x):
    y = np.asarray(x, dtype=float)[..., None] + np.arange(41)
    z = y[..., -1]
    series = (
        np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)
    )
    return series - (1 / y[..., :-1]).sum(axis=-1)


def kl_divergence(x, y):
    normalisers = (
        math.lgamma(x.sum())
        - math.lgamma(y.sum())
        + (log_gamma(y) - log_gamma(x)).sum()
    )
    return normalisers + (x - y) @ (digamma(x) - digamma(x.sum()))


class ReferenceModel:
    """Reference LDA that loads a saved model and processes each document and token separately."""

    def __init__(self, data: DataFolder, key="lda20"):
        (model,) = data.rows("saved_models", model_key=key)
        terms = data.rows("saved_terms", model_key=key)
        self.alpha = np.array(model["alpha"])
        self.docs_seen = model["docs_seen"]
        self.updates_done = model["updates_done"]
        self.rows = {term["token"]: term_id for term_id, term in enumerate(terms)}
        self.eta = np.array([term["eta"] for term in terms])
        self.set_weights(np.array([term["weights"] for term in terms]))

    def set_weights(self, weights):
        self.weights = weights
        self.factors = np.exp(digamma(weights) - digamma(weights.sum(axis=0)))

    def known(self, text):
        return [self.rows[term] for term in words(text) if term in self.rows]

    def shares(self, term_ids, gamma):
        unnormalised = self.factors[term_ids] * np.exp(digamma(gamma))
        return unnormalised / unnormalised.sum(axis=1, keepdims=True)

    def gamma(self, text):
        term_ids = self.known(text)
        gamma = np.ones(len(self.alpha))
        for _ in range(100):
            previous = gamma
            gamma = self.alpha + self.shares(term_ids, gamma).sum(axis=0)
            if np.abs(gamma - previous).mean() < 0.001:
                break
        return gamma

    def score(self, text):
        gamma = self.gamma(text)
        return (
            len(self.known(text)),
            (gamma / gamma.sum()).tolist(),
            int(gamma.argmax()),
        )

    def counts(self, texts):
        counts = np.zeros_like(self.weights)
        for text in texts:
            np.add.at(
                counts,
                self.known(text),
                self.shares(self.known(text), self.gamma(text)),
            )
        return counts

    def update(self, texts):
        step_size, self.docs_seen = (
            1 + self.updates_done
        ) ** -0.5, self.docs_seen + len(texts)
        target = self.eta[:, None] + self.counts(texts) * self.docs_seen / len(texts)
        self.set_weights((1 - step_size) * self.weights + step_size * target)
        self.updates_done += 1

    def refit(self, texts):
        self.set_weights(self.eta[:, None] + self.counts(texts))

    def bound(self, texts):
        elbo = -sum(kl_divergence(topic, self.eta) for topic in self.weights.T)
        for text in texts:
            gamma = self.gamma(text)
            likelihoods = self.factors[self.known(text)] @ np.exp(digamma(gamma))
            elbo += (np.log(likelihoods) - digamma(gamma.sum())).sum()
            elbo -= kl_divergence(gamma, self.alpha)
        return float(elbo)

    def perplexity(self, texts):
        return 2 ** (-self.bound(texts) / sum(len(self.known(text)) for text in texts))

    def weight_rows(self):
        return [
            (topic, token, weight)
            for token, term_id in self.rows.items()
            for topic, weight in enumerate(self.weights[term_id].tolist())
        ]


def get_phrased_texts(data: DataFolder, **filters):
    return [row["phrased_text"] for row in data.rows("phrased_docs", **filters)]


def reference_dictionary(texts):
    """Return the document frequency of each term that appears in at least five texts."""
    doc_freqs = Counter(term for text in texts for term in set(words(text)))
    return {term: count for term, count in doc_freqs.items() if count >= 5}


def relative_perplexity(rows, texts):
    """Return the perplexity under each text's best-fit topic mixture over unigram perplexity."""
    vocab = {
        token: term_id for term_id, token in enumerate({token for _, token, _ in rows})
    }
    topics = np.zeros((len(vocab), 1 + max(topic for topic, _, _ in rows)))
    for topic, token, weight in rows:
        topics[vocab[token], topic] = weight
    topics /= topics.sum(axis=0)
    docs = [[vocab[term] for term in words(text) if term in vocab] for text in texts]
    term_counts = np.bincount([term_id for doc in docs for term_id in doc])
    log_likelihood_gain = 0.0
    for doc in filter(None, docs):
        mixture = np.full(topics.shape[1], 1 / topics.shape[1])
        probs = topics[doc]
        for _ in range(30):
            mixture = mixture * (probs.T @ (1 / (probs @ mixture))) / len(doc)
        log_likelihood_gain += np.log(
            probs @ mixture / (term_counts[doc] / term_counts.sum())
        ).sum()
    return math.exp(-log_likelihood_gain / term_counts.sum())


def get_valid_embeddings(data: DataFolder):
    """Return the finite, 112-dimensional embeddings, keyed by document ID."""
    vectors = {
        r["doc_id"]: np.array(r["embedding"] or [], dtype=float)
        for r in data.rows("doc_vectors")
    }
    return {
        key: vec
        for key, vec in vectors.items()
        if len(vec) == 112 and np.isfinite(vec).all()
    }


def reference_pooled_embeddings(data: DataFolder):
    """Yield each document's ID, in-vocabulary term count and concatenated mean-pooled vectors."""
    vectors = {
        (row["encoder"], row["token"]): row["vec"] for row in data.rows("word_vectors")
    }
    vocab = {token for _, token in vectors}
    for row in data.rows("phrased_docs"):
        terms, embedding = words(row["phrased_text"]), []
        for encoder, dim in (("bidir", 48), ("backward", 32), ("forward", 32)):
            term_vectors = [
                vectors[encoder, term] for term in terms if (encoder, term) in vectors
            ]
            embedding += np.mean(term_vectors or [[0.0] * dim], axis=0).tolist()
        yield row["doc_id"], sum(term in vocab for term in terms), embedding


def reference_pca(points, num_components=12):
    centred = points - points.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False)[2][:num_components]
    return np.column_stack(
        [centred @ pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components]
    )


def squared_error(points, labels):
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def exact_ward(points):
    """Return agglomerative Ward clustering labels, keyed by number of clusters."""
    centroids, sizes, labels = (
        points.copy(),
        np.ones(len(points)),
        np.arange(len(points)),
    )

    def compute_merge_costs(a):
        costs = (
            sizes
            * sizes[a]
            / (sizes + sizes[a])
            * ((centroids - centroids[a]) ** 2).sum(axis=1)
        )
        return np.where((sizes > 0) & (np.arange(len(sizes)) != a), costs, np.inf)

    costs = np.array([compute_merge_costs(a) for a in labels])
    labels_by_k = {}
    for k in range(len(points) - 1, 0, -1):
        a, b = np.unravel_index(costs.argmin(), costs.shape)
        labels_by_k[k] = labels = np.where(labels == b, a, labels)
        centroids[a], sizes[a], sizes[b] = (
            points[labels == a].mean(axis=0),
            sizes[a] + sizes[b],
            0,
        )
        costs[a] = costs[:, a] = compute_merge_costs(a)
        costs[b] = costs[:, b] = np.inf
    return labels_by_k
