"""Multiple-instance learning with a leaky noisy-OR over logistic instance scores, trained on bag-level labels."""

from dataclasses import dataclass

import numpy as np

_STEPS, _FIRST_STEP_SIZE = 400, 0.3
_MOMENTUM, _SCALE_DECAY = 0.9, 0.99
_PRIOR_LEAK, _RIDGE = -5.0, 0.02


@dataclass(frozen=True)
class Bags:
    """Bags of instances. Row ``i`` of ``features`` describes ``copies[i]`` instances of bag ``owners[i]``."""

    n_bags: int
    owners: np.ndarray
    features: np.ndarray
    copies: np.ndarray | int = 1


@dataclass(frozen=True)
class NoisyOr:
    """A bag is positive if any instance or the leak term is. ``leak`` is a log-odds shared by all bags."""

    weights: np.ndarray
    leak: float

    def hazards(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return ``-log P(negative)`` per instance and per bag. These hazards are additive under noisy-OR."""
        instance_hazards = np.logaddexp(0, bags.features @ self.weights)
        hazard_sums = np.bincount(
            bags.owners, bags.copies * instance_hazards, bags.n_bags
        )
        return instance_hazards, np.logaddexp(0, self.leak) + hazard_sums

    def scores(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability per instance and per bag."""
        instance_hazards, bag_hazards = self.hazards(bags)
        return -np.expm1(-instance_hazards), -np.expm1(-bag_hazards)

    def run_scores(
        self, features: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`scores` over sliding windows, where bag ``i`` holds the instances in ``[i, ends[i])``."""
        instance_hazards = np.logaddexp(0, features @ self.weights)
        bounds = np.column_stack([np.arange(len(ends)), ends]).ravel()
        window_hazards = (
            np.logaddexp(0, self.leak)
            + np.add.reduceat(np.append(instance_hazards, 0), bounds)[::2]
        )
        return -np.expm1(-instance_hazards), -np.expm1(-window_hazards)

    @property
    def lowest_score(self) -> float:
        """The probability that an empty bag is positive."""
        return -np.expm1(-np.logaddexp(0, self.leak))


def fit_noisy_or(
    bags: Bags, is_positive: np.ndarray, prior: np.ndarray, lower_bounds: np.ndarray
) -> NoisyOr:
    """Maximize the likelihood of the bag labels using projected Adam, with the learning rate annealed to zero.

    A small L2 penalty shrinks the weights toward ``prior``, and each weight is clipped at its ``lower_bounds`` entry.
    """
    initial_params = params = np.append(prior, _PRIOR_LEAK)
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, _STEPS + 1):
        model = NoisyOr(params[:-1], params[-1])
        gradient = _nll_gradient(model, bags, is_positive) + _RIDGE * (
            params - initial_params
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        step_size = (
            _FIRST_STEP_SIZE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SCALE_DECAY**step)
            / (1 - _MOMENTUM**step)
        )
        params = np.maximum(
            params - step_size * first_moment / (np.sqrt(second_moment) + 1e-8),
            np.append(lower_bounds, -np.inf),
        )
    return NoisyOr(params[:-1], params[-1])


def _nll_gradient(model: NoisyOr, bags: Bags, is_positive: np.ndarray) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights and the leak."""
    instance_hazards, bag_hazards = model.hazards(bags)
    bag_grads = np.where(
        is_positive, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1.0
    )
    logit_grads = bag_grads[bags.owners] * bags.copies * -np.expm1(-instance_hazards)
    return np.append(
        logit_grads @ bags.features, bag_grads.sum() / (1 + np.exp(-model.leak))
    )
