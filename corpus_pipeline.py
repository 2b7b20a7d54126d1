"""Convert raw documents to token ids: quality filtering, line and document deduplication, source mixing, tokenization.

Each stage's output is written to Parquet and read back, so upstream stages are never recomputed. See each operator's
docstring for how it handles nulls, empty texts and duplicate ids. Columns outside the ``documents`` schema are passed
through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from dayloom.llm.corpus import read_corpus_table
from dayloom.llm.line_dedup import dedup_lines_and_drop_emptied
from dayloom.llm.minhash_dedup import dedup_documents
from dayloom.llm.mixing import apply_mix
from dayloom.llm.piece_model import load_piece_model
from dayloom.llm.pieces import encode_texts
from dayloom.llm.quality import drop_low_quality
from dayloom.llm.queries import QUALITY_THRESHOLD, TRAINING_MIX, fit_quality_model
from dayloom.workspace import resolve_output_dir, clean_up_shuffle_files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and use it to drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, drop emptied documents and recompute ``n_chars``."""
    return dedup_lines_and_drop_emptied(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles."""
    return dedup_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source's documents to reach its target word count."""
    return apply_mix(docs, TRAINING_MIX)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``token_ids`` and add the token count as ``n_tokens``."""
    return (
        encode_texts(docs, load_piece_model())
        .drop("text")
        .withColumn("n_tokens", array_size("token_ids"))
    )


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing to a new ``out_dir`` or else the shared directory."""
    base_dir = resolve_output_dir(spark, out_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
        clean_up_shuffle_files(spark)
    return docs
