"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source contributes as many full epochs as fit in its target. To sample the remainder, each document is assigned
an exponential random key divided by its quality. The source is sorted by key, and documents are selected until their
cumulative word count is as close to the target as possible. Only built-in expressions are used, and no step collects
an entire source, or the list of sources, into a single task.

Edge cases: a null text has no words and is included only in full epochs. A null source is treated as a separate source,
and a null id as an ordinary id. Documents with null, NaN or non-positive quality are sampled last. Rows with the same
id, source, text and quality are all counted and are interchangeable. Empty input produces an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    nanvl,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from dayloom.llm.corpus import (
    with_optimizer_barrier,
    document_key,
    explode_range,
    unpack_row,
    pack_row,
    split_words,
)
from dayloom.operators.ordering import running_totals
from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

_MIN_QUALITY = 1e-30


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total word budget is ``volume`` times the corpus word count.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. If ``quality_column`` is not set, lexical diversity is used as the quality score.
    """

    weights: Sequence[float] | Mapping[str, float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    quality_column: str | None = None

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a volume that aren't negative, and at least one epoch"
            )


def word_variety(words: Column) -> Column:
    """Compute lexical diversity (Herdan's C) from 0 to 1: near 1 for prose of any length, low for repetitive text."""
    return try_divide(log1p(size(array_distinct(words))), log1p(size(words)))


def _with_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_map = map_from_arrays(
            lit(list(config.weights)), lit([float(w) for w in config.weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source.name"), lit(0.0))
        )
    ranked = running_totals(sources, [], ["source"], {"rank": lit(1)})
    weight_idx = ((col("rank") - 1) % len(config.weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(w) for w in config.weights]), weight_idx)
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate ``min(cap, scale * weight)`` words per source, with ``scale`` chosen so the targets sum to the budget.

    Sources saturate in order of ``cap / weight``. For each source, assuming that only the preceding ones are saturated
    gives a lower bound on the scale. The bound is exact for one source, so the scale is the maximum of these bounds.
    """
    weight = col("weight")
    cap = col("source_size") * config.max_epochs
    weighted = _with_source_weights(sources, config).withColumn(
        "full_at", coalesce(try_divide(cap, weight), lit(float("inf")))
    )
    cumulative = running_totals(
        weighted, [], ["full_at", "source"], {"ceilings": cap, "weights": weight}
    )
    cumulative = checkpoint(cumulative)
    total_words, total_weight = cumulative.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    remaining_words = lit(config.volume * (total_words or 0)) - (col("ceilings") - cap)
    remaining_weight = lit(total_weight or 0.0) - (col("weights") - weight)
    scale = (
        cumulative.filter(weight > 0)
        .agg(F.max(try_divide(remaining_words, remaining_weight)))
        .first()[0]
        or 0.0
    )
    return cumulative.select(
        "source",
        "source_size",
        least(cap.cast("double"), weight * scale).alias("target"),
    )


def _with_sampling_keys(
    docs: DataFrame, config: MixConfig, *extra_columns: Column
) -> DataFrame:
    """Return each row's ``source``, ``size`` and sort key ``place`` (sampling key, then document key to break ties)."""
    quality_columns = (
        [col(config.quality_column).cast("double").alias("quality")]
        if config.quality_column
        else []
    )
    tokenized = docs.select(
        *extra_columns,
        *quality_columns,
        struct(
            isnull(config.source_column).alias("is_null"),
            col(config.source_column).alias("name"),
        ).alias("source"),
        document_key(config.id_column, config.text_column).alias("doc"),
        with_optimizer_barrier(words=split_words(config.text_column)),
    )
    quality = nanvl(
        col("quality") if quality_columns else word_variety(col("words")), lit(0.0)
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc"), 12) + 0.5
    ) / 2.0**52
    sort_key = struct(
        (-log(uniform) / greatest(quality, lit(_MIN_QUALITY))).alias("key"), "doc"
    )
    keyed = tokenized.select(
        "*", with_optimizer_barrier(size=size("words").cast("long"), place=sort_key)
    )
    return keyed.drop("quality", "doc", "words")


def _allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate copies per source and sort key: all ``n_rows`` get ``epochs`` copies, and ``n_extra`` get one more."""
    counts = checkpoint(
        _with_sampling_keys(docs, config)
        .groupBy("source", "place", "size")
        .agg(count("*").alias("n_rows"))
    )
    n_words = col("size") * col("n_rows")
    targets = _compute_source_targets(
        counts.groupBy("source").agg(F.sum(n_words).alias("source_size")), config
    )
    cumulative = attach(
        running_totals(counts, ["source"], ["place"], {"words_so_far": n_words}),
        targets,
        ["source"],
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = (
        col("target") - epochs * col("source_size") - (col("words_so_far") - n_words)
    )
    n_extra = least(
        greatest(floor(try_divide(remaining_words, "size") + 0.5), lit(0)), "n_rows"
    )
    return cumulative.withColumns({"epochs": epochs, "n_extra": n_extra})


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's id, source, ``size`` in words, ``source_size``, source ``target`` and number of ``copies``."""
    rows = _allocate_copies(docs, config).withColumn(
        "row_no", explode_range(col("n_rows"))
    )
    return rows.select(
        col("place.doc.id").alias(config.id_column),
        col("source.name").alias(config.source_column),
        "size",
        "source_size",
        "target",
        (col("epochs") + (col("row_no") < col("n_extra")).cast("long")).alias("copies"),
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` according to ``plan_mix`` and preserving all columns.

    Sampling keys are recomputed and compared with a per-source cutoff, which avoids joining the texts by id.
    """
    is_full = col("n_extra") == col("n_rows")
    is_partial = col("n_extra").between(1, col("n_rows") - 1)
    cutoffs = _allocate_copies(docs, config).groupBy("source", "epochs")
    cutoffs = cutoffs.agg(
        F.max(when(is_full, col("place"))).alias("last"),
        F.max(when(is_partial, struct("place", "n_extra"))).alias("split"),
    )
    cutoffs = checkpoint(cutoffs)
    rows = attach(_with_sampling_keys(docs, config, pack_row()), cutoffs, ["source"])
    extra_copy = when((col("place") <= col("last")) & (col("size") > 0), 1).otherwise(0)
    mixed = rows.select("row", explode_range(col("epochs") + extra_copy))
    if cutoffs.filter("split IS NOT NULL").count():
        # The cutoff falls within a group of duplicate rows, so replicate one of them for each copy that fits.
        boundary_rows = rows.filter("place = split.place").dropDuplicates(["source"])
        mixed = mixed.union(
            boundary_rows.select("row", explode_range(col("split.n_extra")))
        )
    return unpack_row(mixed)
