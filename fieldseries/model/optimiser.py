"""Adam with a cyclical learning rate, outer momentum over averaged shards, and checkpoints to resume training."""

import io
from dataclasses import asdict, dataclass, replace

import numpy as np

CYCLE_MODES = ("constant", "halving", "exponential")

# Adam's decay rates and the guard against division by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


@dataclass(frozen=True)
class CyclicalLearningRate:
    """A triangular schedule that rises from ``base_rate`` for ``half_cycle`` updates, then falls back (Smith, 2017).

    The peak stays at ``max_rate`` (``constant``), halves with each cycle (``halving``), or decays by ``gamma``
    with each update (``exponential``).
    """

    base_rate: float = 1e-6
    max_rate: float = 0.002
    half_cycle: int = 250
    mode: str = "constant"
    gamma: float = 0.99995

    def __post_init__(self) -> None:
        if self.mode not in CYCLE_MODES:
            raise ValueError(
                f"unknown cycle mode {self.mode!r}; choose from {CYCLE_MODES}"
            )
        if not (0 <= self.base_rate <= self.max_rate and self.half_cycle > 0):
            raise ValueError(
                "the rates must satisfy 0 <= base_rate <= max_rate, with a positive half_cycle"
            )

    def at(self, step: int) -> float:
        """Return the learning rate for the zero-based ``step``."""
        completed_cycles, phase = divmod(step, 2 * self.half_cycle)
        peak_scale = {
            "constant": 1.0,
            "halving": 0.5**completed_cycles,
            "exponential": self.gamma**step,
        }[self.mode]
        return self.base_rate + (self.max_rate - self.base_rate) * peak_scale * (
            1 - abs(phase / self.half_cycle - 1)
        )


@dataclass(frozen=True, eq=False)
class Checkpoint:
    """The weights after ``epoch_no``, with Adam's two moments and the ``velocity`` of the shard-averaged updates.

    ``step`` counts sequential updates and drives the learning rate schedule; ``updates`` is the total across shards.
    """

    epoch_no: int
    step: int
    updates: int
    weights: np.ndarray
    momentum: np.ndarray
    variance: np.ndarray
    velocity: np.ndarray

    @classmethod
    def fresh(cls, weights: np.ndarray, epoch_no: int = 0) -> "Checkpoint":
        """Create a checkpoint with the given weights and zeroed optimiser state."""
        return cls(epoch_no, 0, 0, weights, *np.zeros((3, len(weights))))

    def updated(
        self, gradient: np.ndarray, schedule: CyclicalLearningRate
    ) -> "Checkpoint":
        """Return the checkpoint after one Adam update."""
        step = self.step + 1
        momentum = _BETA_1 * self.momentum + (1 - _BETA_1) * gradient
        variance = _BETA_2 * self.variance + (1 - _BETA_2) * gradient**2
        direction = (
            momentum
            / (1 - _BETA_1**step)
            / (np.sqrt(variance / (1 - _BETA_2**step)) + _EPSILON)
        )
        weights = self.weights - schedule.at(self.step) * direction
        return replace(
            self, step=step, weights=weights, momentum=momentum, variance=variance
        )

    def carried_on(
        self, start_weights: np.ndarray, outer_momentum: float
    ) -> "Checkpoint":
        """Apply Nesterov momentum, treating the change since ``start_weights`` as one outer descent step."""
        velocity = outer_momentum * self.velocity + (self.weights - start_weights)
        return replace(
            self, weights=self.weights + outer_momentum * velocity, velocity=velocity
        )

    def to_bytes(self) -> bytes:
        """Serialise the checkpoint as a NumPy ``.npz`` archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Checkpoint":
        """Deserialise a checkpoint written by :meth:`to_bytes`."""
        with np.load(io.BytesIO(content)) as archive:
            return cls(
                **{
                    name: value if value.ndim else value.item()
                    for name, value in archive.items()
                }
            )
