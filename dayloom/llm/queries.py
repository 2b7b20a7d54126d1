"""Jobs that run corpus operators on full tables with production settings, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, size

from dayloom.llm.corpus import in_fold, read_corpus_table
from dayloom.llm.embedding_dedup import find_near_duplicate_vectors
from dayloom.llm.katz import fit_katz, score_texts
from dayloom.llm.line_dedup import dedup_lines
from dayloom.llm.minhash_dedup import ChosenPathConfig, find_near_duplicate_documents
from dayloom.llm.mixing import MixConfig, plan_mix
from dayloom.llm.neighbour_search import nearest_neighbours
from dayloom.llm.piece_model import load_piece_model
from dayloom.llm.pieces import encode_texts
from dayloom.llm.quality import RuleEnsemble, fit_rule_ensemble, score_quality
from dayloom.llm.sharding import shard_documents
from dayloom.llm.web_archive import archive_pages, read_archived_payloads
from dayloom.workspace import resolve_output_dir

QUALITY_THRESHOLD = 0.7
TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)

_HELD_OUT_FOLD = 2
_QUALITY_FOLDS = 4
_LANGUAGE_FOLDS = 7


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Fit the quality rules on ``docs`` using labels from three of four folds; the fourth is held out."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_rule_ensemble(
        docs, labels.filter(~in_fold("doc_id", _QUALITY_FOLDS, _HELD_OUT_FOLD))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from 0 to 1, its prediction at a 0.7 threshold and a held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        in_fold("doc_id", _QUALITY_FOLDS, _HELD_OUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and connected component, linking same-label vectors at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, group_column="label"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs at Jaccard similarity >= 0.8 on four-word shingles."""
    return find_near_duplicate_documents(
        read_corpus_table(spark, data_dir, "documents"),
        ChosenPathConfig(shingle_words=4),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and report each document's removed line numbers."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).withColumn("n_removed", size("removed_lines"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, its token count and whether decoding reproduces the text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, load_piece_model(model_path), check="round_trip")
    return encoded.select(
        "doc_id", "token_ids", array_size("token_ids").alias("n_tokens"), "round_trip"
    )


def page_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to new WARC files, using revisit records for large duplicate payloads, and read back a summary."""
    archive_dir = resolve_output_dir(spark, out_dir, "page_archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_payloads(spark, archive_dir)


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a bigram Katz model on six of seven folds and compute every document's log probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", _LANGUAGE_FOLDS, _HELD_OUT_FOLD)
    model = fit_katz(docs.filter(~held_out), order=2, out_dir=out_dir)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for source weights 5, 2, 1, a 150% budget and at most two epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight byte-balanced shards, co-locating identical texts."""
    shards = shard_documents(
        read_corpus_table(spark, data_dir, "documents"), n_shards=8
    )
    # Shards are balanced by bytes, not by key, so a row's assignment after adding a shard cannot be predicted.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
