"""Sample a corpus so that its tokens match target proportions along several dimensions at once.

Targets specify only marginals, such as the proportions of each source and each language. Iterative proportional
fitting (Deming and Stephan, 1940) finds one factor per dimension value so that their products satisfy all marginals
while changing the corpus's joint distribution as little as possible. Those products are the sampling probabilities.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import to_struct_array
from fieldseries.llm.byte_bpe import ENCODING_CHUNK_BYTES, ByteBpe
from fieldseries.llm.frames import (
    chunked_arrow_udf,
    quoted_col,
    with_derived_columns,
    struct_fields,
    join_lookup,
    cache_per_worker,
    text_of,
)
from fieldseries.llm.raking import Target, rake_as_table, rake_in_memory
from fieldseries.llm.samples import uniform
from fieldseries.llm.topics import TopicModel
from fieldseries.operators.placement import (
    broadcast_if_small,
    materialise,
    estimate_row_bytes,
)

# Cell tables larger than this are raked with Spark jobs, which is slower but gives the same probabilities.
IN_MEMORY_BYTES = 32 << 20

_TARGET_GAP_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Mixture:
    """``cells`` holds the fitted sampling ``probability`` for each ``key``, an array of dimension values.

    ``miss`` is the largest gap between a target and its expected value in the sample, as a fraction of the budget.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    miss: float

    def draw(self, docs: DataFrame, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
        """Add ``probability`` and ``sampled``. Cells not seen during fitting have probability 0.

        The random value depends only on the id and the seed, so reruns are deterministic and rows with the same id,
        including null, get the same value. Documents are shuffled only if the cell table is too large to broadcast.
        """

        def build_outputs(cell: Column) -> dict[str, Column]:
            probability = F.coalesce(cell.probability, F.lit(0.0))
            return {
                "probability": probability,
                "sampled": uniform(quoted_col(id_col), F.lit(f"mix {seed}"))
                < probability,
            }

        return join_lookup(
            docs,
            _cell_key(self.dimensions),
            broadcast_if_small(self.cells),
            build_outputs,
        )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_fraction: float,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit probabilities for sampling ``token_fraction`` of all tokens to match ``targets``, keyed by column name.

    A target is either a ``TemperedTarget`` or a mapping from column values, as strings, to weights; values without a
    weight are not sampled. Null is treated as a regular value, and null or negative token counts are treated as 0.
    Sampling is without replacement, so targets may be infeasible; the fit then gets as close as it can and warns.

    Fitting uses one row per cell and supports any number of cells. If there are no tokens, all probabilities are 0.
    """
    if not targets or not 0 < token_fraction <= 1:
        raise ValueError(
            "give at least one target, and a token_fraction above 0 and at most 1"
        )
    token_sum = F.sum(F.greatest(quoted_col(tokens_col).cast("bigint"), F.lit(0)))
    cells_df = materialise(
        docs.groupBy(_cell_key(tuple(targets)).alias("key")).agg(
            token_sum.alias("supply")
        )
    )
    [(total_tokens, size_bytes)] = cells_df.selectExpr(
        "sum(supply)", f"sum({estimate_row_bytes(cells_df.columns)})"
    ).collect()
    if not total_tokens:
        return Mixture(
            tuple(targets), cells_df.selectExpr("key", "0D AS probability"), 0.0
        )

    token_budget = token_fraction * total_tokens
    rake = rake_in_memory if size_bytes <= IN_MEMORY_BYTES else rake_as_table
    cells_df, max_gap = rake(cells_df, list(targets.values()), token_budget)
    if max_gap > _TARGET_GAP_TOLERANCE * token_budget:
        warnings.warn(
            f"a target is out of reach by {max_gap / token_budget:.1%} of the token budget",
            stacklevel=2,
        )
    return Mixture(tuple(targets), cells_df, max_gap / token_budget)


def with_tokens_and_topic(
    docs: DataFrame,
    tokenizer_json: bytes,
    topics: TopicModel,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``topic`` and ``n_tokens``, counted with the byte-level tokenizer defined by ``tokenizer_json``.

    Null text has no tokens. A single UDF computes both columns, so each task needs only one Python worker.
    """
    get_encoder = cache_per_worker(docs.sparkSession, lambda: ByteBpe(tokenizer_json))

    def annotate(texts: pa.Array, languages: pa.Array) -> pa.StructArray:
        return to_struct_array(
            n_tokens=get_encoder().encode(texts, end_id=0).sizes - 1,
            topic=topics.nearest(texts, languages),
        )

    annotate_udf = chunked_arrow_udf(
        annotate, "n_tokens bigint, topic bigint", ENCODING_CHUNK_BYTES
    )
    return with_derived_columns(
        docs,
        annotate_udf(text_of(text_col), text_of(lang_col)),
        struct_fields("n_tokens", "topic"),
    )


def _cell_key(dimensions: tuple[str, ...]) -> Column:
    """Build an array of the dimension values as valid UTF-8, since invalid bytes would not round-trip through Python."""
    return F.array(
        *(F.make_valid_utf8(quoted_col(name).cast("string")) for name in dimensions)
    )
