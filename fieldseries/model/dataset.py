"""A panel dataset split by site, with the derived data needed for training and scoring."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from fieldseries.model.training import Shards, shard_sequences
from fieldseries.operators.placement import materialise
from fieldseries.plans.panel import (
    LABEL,
    Calendar,
    Scaler,
    clean_panel,
    fit_scaler,
    pack_sequences,
    with_splits,
)
from fieldseries.schemas import FEATURES


@dataclass(frozen=True)
class Dataset:
    """A panel with one row per site and day, holding ``split``, the label and the features. It is scanned repeatedly."""

    panel: DataFrame
    keys: tuple[str, ...] = ("site",)
    calendar: Calendar = Calendar()
    features: tuple[str, ...] = FEATURES
    _shards: dict[int | None, Shards] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def from_file_rows(
        cls, raw_df: DataFrame, holdout: DataFrame, calendar: Calendar = Calendar()
    ) -> "Dataset":
        """Clean the rows of a panel file and assign splits from a list of held-out sites."""
        return cls(
            materialise(with_splits(clean_panel(raw_df), holdout)), calendar=calendar
        )

    @cached_property
    def scaler(self) -> Scaler:
        """The feature scaler, fitted on the training sites only."""
        return fit_scaler(self.panel, self.calendar, self.features)

    @cached_property
    def sequences(self) -> DataFrame:
        """The standardised sequence of each site. Unlabelled days are masked out, including their features."""
        return pack_sequences(
            self.panel, [*self.keys, "split"], self.scaler.standardised(), self.calendar
        )

    @cached_property
    def _training_summary(self) -> tuple[int, float]:
        site_count_expr = f"count(DISTINCT {', '.join(self.keys)})"
        mean_label_expr = (
            f"coalesce(avg({LABEL}) FILTER (WHERE {self.calendar.covers}), 0D)"
        )
        return tuple(
            self.panel.filter("split = 'train'")
            .selectExpr(site_count_expr, mean_label_expr)
            .collect()[0]
        )

    @property
    def mean_target(self) -> float:
        """The mean observed label of the training sites."""
        return self._training_summary[1]

    @cached_property
    def stored_sequences(self) -> DataFrame:
        """:attr:`sequences`, materialised so that repeated reads do not recompute them."""
        return materialise(self.sequences)

    def training_shards(self, shard_sites: int | None) -> Shards:
        """Return the sharded training sequences. Held-out sites are excluded, so they cannot leak into the weights."""
        if shard_sites not in self._shards:
            sequences = self.stored_sequences.filter("split = 'train'")
            self._shards[shard_sites] = shard_sequences(
                sequences, self.keys, self._training_summary[0], shard_sites
            )
        return self._shards[shard_sites]
