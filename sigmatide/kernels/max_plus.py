"""The Viterbi algorithm as a matrix product over the max-plus semiring.

Entry (i, j) of a step's matrix is the log-probability of transitioning from state i to state j and emitting that step's
observation. The product is associative, so any segment of steps can be reduced to a single matrix. This allows a
segment to be reduced in a few vectorised operations, and a series to be partitioned across many tasks.
"""

import numpy as np


class Trellis:
    """The max-plus product of one or more ``steps``, with shape (states, states, time).

    ``best[i, j]`` is the score of the best path that is in state i before the first step and in j after the last.
    """

    def __init__(self, steps: np.ndarray):
        self._levels = [steps]
        while steps.shape[-1] > 1:
            n_paired = steps.shape[-1] // 2 * 2
            products = (
                steps[:, :, None, 0:n_paired:2] + steps[None, :, :, 1:n_paired:2]
            ).max(axis=1)
            steps = np.concatenate([products, steps[..., n_paired:]], axis=-1)
            self._levels.append(steps)
        self.best = steps[..., 0]

    def path(self, start_state: int, end_state: int) -> np.ndarray:
        """Return the state after each step on the best path between the given states. Ties go to the lower state."""
        states = np.array([start_state, end_state])
        for steps in self._levels[-2::-1]:
            pairs = np.arange(steps.shape[-1] // 2)
            midpoint_scores = (
                steps[states[pairs], :, 2 * pairs]
                + steps[:, states[pairs + 1], 2 * pairs + 1].T
            )
            states = np.insert(states, pairs + 1, midpoint_scores.argmax(axis=1))
        return states[1:]


def build_step_matrices(
    log_densities: np.ndarray, transition: np.ndarray, initial: np.ndarray | None
) -> np.ndarray:
    """Build step matrices from ``log_densities`` (states, time). The first step uses ``initial`` if it is given."""
    with np.errstate(divide="ignore"):
        steps = np.log(transition)[:, :, None] + log_densities
        if initial is not None:
            steps[:, :, 0] = np.log(initial) + log_densities[:, 0]
    return steps
