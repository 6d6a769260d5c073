"""Predefined queries that run the corpus operators with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.llm.collocations import mine_collocations
from fieldseries.llm.embedding_dedup import find_embedding_duplicates
from fieldseries.llm.filter_audit import (
    audit_filters,
    flag_duplicates,
    with_text_profile,
)
from fieldseries.llm.language_id import fit_language_model
from fieldseries.llm.line_frequency import remove_frequent_lines
from fieldseries.llm.mixing import fit_mixture, with_tokens_and_topic
from fieldseries.llm.piece_lattice import PieceVocabulary
from fieldseries.llm.piece_sampling import decode_pieces, sample_pieces
from fieldseries.llm.pii import fit_pii_model
from fieldseries.llm.pii_candidates import HIGH_CONFIDENCE_PATTERNS
from fieldseries.llm.raking import TemperedTarget
from fieldseries.llm.simhash import near_duplicate_groups
from fieldseries.llm.substring_dedup import remove_repeated_passages
from fieldseries.llm.text_statistics import STATISTICS, with_text_statistics
from fieldseries.llm.token_shards import TokenShards
from fieldseries.llm.topics import TopicModel, fit_topics
from fieldseries.llm.toxicity import fit_toxicity_model
from fieldseries.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_vocabulary,
)
from fieldseries.operators.placement import materialise, allow_skew_join
from fieldseries.sources.files import create_scratch_folder

END_OF_DOCUMENT_ID = 2

# Downweight large sources and languages in favor of small ones, and sample half of all tokens.
MIXING_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.9),
}
MIXING_TOKEN_FRACTION = 0.5

# Failure condition for each audited filter: too short, repetitive, too much uppercase, contains symbols, or duplicate.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "later_copy",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, repetition and boilerplate filters."""
    cleaned_df = remove_frequent_lines(
        with_text_statistics(read_corpus_table(spark, data_dir))
    )
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return cleaned_df.select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
        "n_removed_words",
    )


def kernel_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def counterfactual_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def wavelet_token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer = read_vocabulary(spark, BYTE_BPE_FILE, tokenizer_dir)
    shards = TokenShards.write(
        docs, create_scratch_folder(spark, "shards"), tokenizer, END_OF_DOCUMENT_ID
    )
    return shards.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), max_distance=2, shingle_words=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of the remaining words."""
    cleaned_df = remove_repeated_passages(read_corpus_table(spark, data_dir), window=20)
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def build_mixing_table(
    docs: DataFrame, topic_model: TopicModel, tokenizer_dir: str | None = None
) -> DataFrame:
    """Materialise a table of each document's id, ``MIXING_TARGETS`` columns and byte-level token count."""
    tokenizer = read_vocabulary(docs.sparkSession, BYTE_BPE_FILE, tokenizer_dir)
    return materialise(
        with_tokens_and_topic(docs, tokenizer, topic_model).select(
            "doc_id", *MIXING_TARGETS, "n_tokens"
        )
    )


def raked_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's inclusion probability and flag for a sample balanced by source, language and topic."""
    docs = read_corpus_table(spark, data_dir)
    mixing_df = build_mixing_table(docs, fit_topics(docs), tokenizer_dir)
    return fit_mixture(mixing_df, MIXING_TARGETS, MIXING_TOKEN_FRACTION).draw(mixing_df)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of same-label neighbors (cosine similarity >= 0.93) and its connected component."""
    groups = find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def load_piece_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceVocabulary:
    return PieceVocabulary(read_vocabulary(spark, PIECE_MODEL_FILE, tokenizer_dir))


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a reproducible SentencePiece segmentation of each document and check that its ids decode losslessly."""
    vocabulary = load_piece_vocabulary(spark, tokenizer_dir)
    decoded_df = decode_pieces(
        sample_pieces(read_corpus_table(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.selectExpr(
        "doc_id", "n_pieces", "piece_ids", "decoded_text <=> text AS lossless"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among two- to five-word phrases that occur at least 100 times."""
    return mine_collocations(read_corpus_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the high-confidence spans."""
    docs = read_corpus_table(spark, data_dir)
    format_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    annotated_df = fit_pii_model(docs).annotate(docs.select("doc_id", "text"))
    return annotated_df.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.certain) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in HIGH_CONFIDENCE_PATTERNS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents each of the five filters removes per source, in all 120 orderings."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "text")
    profiles = flag_duplicates(materialise(with_text_profile(docs).drop("text")))
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    filters = {
        name: F.expr(fail_condition) for name, fail_condition in AUDITED_FILTERS.items()
    }
    tracked_labels = {name: F.col(name) for name in ("good", "toxic")}
    return audit_filters(
        profiles.join(allow_skew_join(labels), "doc_id", "left"),
        filters,
        tracked_labels,
    )
