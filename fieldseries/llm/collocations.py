"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldseries.functions import named_columns
from fieldseries.llm.phrase_counting import CountingConfig, PhraseCounts, count_phrases
from fieldseries.operators.placement import broadcast_if_small, default_task_count

_PHRASE_KEY = ["lang", "phrase"]
_FAN_IN = 64


def mine_collocations(
    docs: DataFrame,
    counting: CountingConfig = CountingConfig(),
    absorbed_pct: int = 100,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the ``top`` rows of :func:`score_phrases` per language with a 1-based ``rank``, and no other columns.

    Score ties are broken by higher frequency, then by byte order. See :func:`count_phrases` for how texts are
    parsed. A corpus without frequent phrases, such as an empty one, returns no rows.
    """
    scored = score_phrases(
        count_phrases(docs, counting, text_col, lang_col), absorbed_pct
    )
    return _top_k_per_language(scored, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut"
    )


def score_phrases(counts: PhraseCounts, absorbed_pct: int = 100) -> DataFrame:
    """Return each frequent multi-word phrase with its minimum ``score`` and that split point, ``cut`` (first on ties).

    A phrase that occurs ``a`` times among ``n`` words, split into parts that occur ``l`` and ``r`` times, scores
    exactly ``floor(1000 * a * n / (l * r))``. It is dropped if a longer frequent phrase contains it and has at
    least ``absorbed_pct`` percent of its occurrences.
    """
    phrases = counts.frequent.selectExpr(
        *_PHRASE_KEY, "occurrences AS a", "size(split(phrase, ' ')) AS words"
    )
    phrases = phrases.filter("words > 1")
    # A phrase is never more frequent than its subphrases, so only superphrases one word longer need checking.
    subphrases_sql = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    subphrases = phrases.filter("words > 2").selectExpr(
        "lang", f"{subphrases_sql} AS phrase", "a"
    )
    candidates = phrases.join(
        subphrases.groupBy(*_PHRASE_KEY).agg(*named_columns(longer="max(a)")),
        _PHRASE_KEY,
        "left",
    )
    candidates = candidates.filter(
        f"longer IS NULL OR 100 * longer < {int(absorbed_pct)} * a"
    )

    splits = candidates.selectExpr(
        *_PHRASE_KEY, "a", "words", "explode(sequence(1L, words - 1)) AS cut"
    )
    for side, word_count_sql in ("l", "cut"), ("r", "cut - words"):
        side_counts = counts.frequent.selectExpr(
            "lang", "phrase AS side", f"occurrences AS {side}"
        )
        splits = splits.selectExpr(
            "*", f"substring_index(phrase, ' ', int({word_count_sql})) AS side"
        )
        splits = splits.join(side_counts, ["lang", "side"]).drop("side")
    score_sql = (
        "(CAST(a AS decimal(19)) * n * 1000) div (CAST(l AS decimal(19)) * r) AS score"
    )
    return (
        splits.join(broadcast_if_small(counts.words), "lang")
        .groupBy(*_PHRASE_KEY, "a", "n")
        .agg(*named_columns(weakest=f"min(struct({score_sql}, cut, l, r))"))
        .select(*_PHRASE_KEY, "a", "n", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Take the top ``k`` per hash bucket, merging ``_FAN_IN`` buckets per round so no task sorts a whole language."""
    num_buckets = default_task_count(scored.sparkSession)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("bigint")).filter(
            F.col("rank") <= k
        )
        if num_buckets == 1:
            return scored
        num_buckets = ceil(num_buckets / _FAN_IN)
