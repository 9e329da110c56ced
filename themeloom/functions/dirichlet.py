"""Gamma-family functions and Dirichlet formulas for topic models that NumPy does not provide.

Each special function shifts its argument up by eight using its recurrence relation and then applies
the asymptotic series, which is accurate to about 1e-13 in that range.
"""

import numpy as np

NEWTON_STEPS = 200


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``log_gamma`` for positive ``x``."""
    p = x * (x + 7.0)
    recurrence = (2.0 * x + 7.0) * (
        1.0 / p + 1.0 / (p + 6.0) + 1.0 / (p + 10.0) + 1.0 / (p + 12.0)
    )
    y = x + 8.0
    z = 1.0 / (y * y)
    tail = 1 / 240 - z * (1 / 132 - z * (691 / 32760))
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * tail)))
    return np.log(y) - 0.5 / y - series - recurrence


def trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``digamma`` for positive ``x``."""
    y = x + 8.0
    z = 1.0 / (y * y)
    series = z * (1 / 6 - z * (1 / 30 - z * (1 / 42 - z * (1 / 30 - z * (5 / 66)))))
    return (1.0 + 0.5 / y + series) / y + sum(
        1.0 / (x + shift) ** 2 for shift in range(8)
    )


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute the logarithm of the gamma function for positive ``x``."""
    p = x * (x + 7.0)
    recurrence = np.log(p * (p + 6.0) * (p + 10.0) * (p + 12.0))
    y = x + 8.0
    z = 1.0 / (y * y)
    series = (1 / 12 - z * (1 / 360 - z * (1 / 1260 - z * (1 / 1680 - z / 1188)))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2.0 * np.pi) + series - recurrence


def inverse_digamma(y: np.ndarray) -> np.ndarray:
    """Solve ``digamma(x) = y`` for positive ``x`` (Minka 2000, appendix C)."""
    x = np.where(
        y >= -2.22, np.exp(y) + 0.5, -1.0 / (np.minimum(y, -2.22) + np.euler_gamma)
    )
    for _ in range(6):
        x = x - (digamma(x) - y) / trigamma(x)
    return x


def expected_log(alpha: np.ndarray) -> np.ndarray:
    """Compute E[log p] under the Dirichlet distribution parameterised by each row."""
    return digamma(alpha) - digamma(alpha.sum(axis=-1, keepdims=True))


def kl_divergence_terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the per-coordinate terms of KL(Dirichlet(x) || Dirichlet(y)).

    The divergence is the sum of these terms minus this function applied to the two totals, so it
    can be aggregated over coordinates in different partitions.
    """
    return log_gamma(y) - log_gamma(x) + (x - y) * digamma(x)


def kl_divergence(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute KL(Dirichlet(x) || Dirichlet(y)) in nats for each row."""
    return kl_divergence_terms(x, y).sum(axis=-1) - kl_divergence_terms(
        x.sum(axis=-1), y.sum(axis=-1)
    )


def fit_dirichlet(mean_log: np.ndarray, initial_alpha: np.ndarray) -> np.ndarray:
    """Solve ``expected_log(alpha) = mean_log`` for ``alpha`` by Newton's method (Minka 2000).

    With a single coordinate any value is a solution, so ``initial_alpha`` is returned.
    """
    alpha = np.asarray(initial_alpha, dtype=np.float64)
    if len(alpha) < 2:
        return alpha
    for _ in range(NEWTON_STEPS):
        gradient = mean_log - expected_log(alpha)
        curvature = trigamma(alpha)
        coupling = (gradient / curvature).sum() / (
            (1.0 / curvature).sum() - 1.0 / trigamma(alpha.sum())
        )
        step = (gradient - coupling) / curvature
        # Damp the step so that it at most halves any parameter, keeping them all positive.
        alpha = alpha + step / max(1.0, 2.0 * (-step / alpha).max())
        if np.abs(step / alpha).max() < 1e-12:
            break
    return alpha
