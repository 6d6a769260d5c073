"""Pipeline from raw documents to training token IDs: filter, deduplicate, balance and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. Every stage except the last preserves its input columns.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.llm.mixing import fit_mixture
from fieldseries.llm.piece_sampling import sample_pieces
from fieldseries.llm.queries import (
    MIXING_TARGETS,
    MIXING_TOKEN_FRACTION,
    build_mixing_table,
    load_piece_vocabulary,
    read_corpus_table,
)
from fieldseries.llm.simhash import drop_near_duplicates
from fieldseries.llm.substring_dedup import remove_repeated_passages
from fieldseries.llm.topics import fit_topics
from fieldseries.llm.toxicity import fit_toxicity_model
from fieldseries.sources import files
from fieldseries.sources.versions import table_version


def _with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as an ``original`` struct, so operator outputs cannot overwrite it."""
    return docs.select(*columns, F.struct("*").alias("original"))


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it flags. Null texts are kept."""
    return fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Duplicate rows form a cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words. Drop a document only if all its words are removed.

    If an ``n_chars`` column exists, it is recomputed for modified documents.
    """
    deduplicated = remove_repeated_passages(
        _with_original_row(docs, "doc_id", "text"), window=20
    )
    updated_row = F.col("original").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.expr("IF(n_removed > 0, length(kept_text), original.n_chars)")
        )
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(updated_row.alias("revised"))
        .select("revised.*")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic. A null source or language is its own group."""
    topics = fit_topics(docs)
    mixture = fit_mixture(
        build_mixing_table(docs, topics), MIXING_TARGETS, MIXING_TOKEN_FRACTION
    )
    flagged_docs = mixture.draw(
        topics.annotate(_with_original_row(docs, "doc_id", "text", "source", "lang"))
    )
    return flagged_docs.filter("sampled").select("original.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_pieces`` and sampled ``piece_ids`` (null for null text), verified by decoding."""
    return sample_pieces(docs, load_piece_vocabulary(spark), verify=True).select(
        "doc_id", "n_pieces", "piece_ids"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_similar_documents),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet as input for the next.

    Outputs are written under the stage name in ``work_dir``, which defaults to a new directory inside
    ``spark.checkpoint.dir`` that lasts for the lifetime of the application. A stage that already completed there on
    the same input is skipped. Outputs are never overwritten: later attempts write to ``<name>-2`` and so on.
    """
    base_dir = work_dir or files.create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    for name, stage in STAGES:
        marker = f"_made_from_{table_version(spark, *input_paths)}"
        output_dir, is_complete = _resolve_stage_dir(spark, base_dir, name, marker)
        if not is_complete:
            stage(spark, docs, sf_dir).write.parquet(output_dir)
            files.write_bytes(spark, f"{output_dir}/{marker}")
        docs = spark.read.parquet(output_dir)
        input_paths = [output_dir]
    return docs


def _resolve_stage_dir(
    spark: SparkSession, base_dir: str, name: str, marker: str
) -> tuple[str, bool]:
    """Return ``(path, is_complete)`` for the stage directory containing ``marker``, or else the next unused path."""
    existing_names = files.list_names(spark, base_dir)
    for attempt in count(1):
        dir_name = f"{name}-{attempt}" if attempt > 1 else name
        if dir_name not in existing_names or marker in files.list_names(
            spark, f"{base_dir}/{dir_name}"
        ):
            return f"{base_dir}/{dir_name}", dir_name in existing_names
