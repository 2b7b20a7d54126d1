"""Text quality classification with a sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on statistics of labelled texts. Every root-to-node path becomes a rule,
a conjunction of threshold conditions. Lasso logistic regression weights the rules and sets most weights to zero. The
rest are compiled into one column expression, so scoring is a projection with no shuffle, model object or Python UDF.

Edge cases: null text is scored as empty text, whose statistics are all 0. Labels that are null, are not 0 or 1, or have
no matching document are dropped. Duplicate labelled rows count once, and an id with both labels counts for both.
If the labels contain only one class, every text gets that class; with no labels, every text scores 1, since there is
no evidence of low quality. Every input row is scored, regardless of its id.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    length,
    lit,
    log1p,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
    xxhash64,
)

from dayloom.llm.corpus import (
    with_optimizer_barrier,
    null_to_empty,
    unpack_row,
    pack_row,
    split_words,
)
from dayloom.workspace import checkpoint

MAX_TRAINING_ROWS = 20_000

_TRAINING_PARTITIONS = 4
_SPLIT_PATTERN = re.compile(
    r"^( +)(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A split predicate: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule) -> Column:
    return reduce(and_, (expr(str(condition)) for condition in rule)).cast("double")


def _sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced binary tree to keep the expression shallow."""
    return (
        terms[0]
        if len(terms) == 1
        else _sum(terms[: len(terms) // 2]) + _sum(terms[len(terms) // 2 :])
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the score from 0 to 1 as an expression over the columns of ``with_statistics``."""
        log_odds = _sum(
            [
                lit(self.intercept),
                *(
                    _evaluate_rule(rule) * weight
                    for rule, weight in self.weights.items()
                ),
            ]
        )
        return 1 / (1 + exp(-log_odds))

    def describe(self) -> list[str]:
        """Format the rules as SQL conditions with their weights, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.3f} if {' AND '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def _build_text_statistics() -> dict[str, Column]:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("marks", f"[^{char_class}]+", ""))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    n_chars = col("n_chars")
    n_words = size("words")
    n_lines = size("lines")
    n_distinct = size(array_distinct("words"))
    return {
        "n_words": n_words.cast("double"),
        "chars_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "distinct_word_share": safe_divide(n_distinct, n_words),
        "word_variety": safe_divide(log1p(n_distinct), log1p(n_words)),
        "distinct_line_share": safe_divide(size(array_distinct("lines")), n_lines),
        "capital_share": safe_divide(count_chars(r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(count_chars(r"\p{N}"), n_chars),
        "symbol_share": safe_divide(count_chars(r"\p{S}#%&*@/\\_{}\[\]"), n_chars),
        "stops_per_word": safe_divide(count_chars(".。"), n_words),
        "commas_per_word": safe_divide(count_chars(",;:、，"), n_words),
        "exclamations_per_word": safe_divide(count_chars("!?"), n_words),
    }


def with_statistics(df: DataFrame, text_column: str, passthrough: Column) -> DataFrame:
    """Select ``passthrough`` aliased as ``row``, along with statistics computed over the full text."""
    text = null_to_empty(text_column)
    text_parts = with_optimizer_barrier(
        n_chars=length(text),
        words=split_words(text),
        lines=array_remove(split(text, "\n"), ""),
        # Most text is lowercase letters and spaces. Strip them once so the character counts scan a short string.
        marks=regexp_replace(text, r"[a-z \p{Ll}\p{Lo}]+", ""),
    )
    return df.select(passthrough.alias("row"), text_parts).select(
        "row", with_optimizer_barrier(**_build_text_statistics())
    )


def parse_tree_rules(debug_string: str, feature_names: list[str]) -> Iterator[Rule]:
    """Yield each node's rule from an MLlib debug string, keeping the tightest bound per feature and direction."""
    path: list[tuple[int, Condition]] = []
    for indent, branch, feature, threshold in _SPLIT_PATTERN.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    feature_names[int(feature)], branch == "Else", float(threshold)
                ),
            )
        )
        yield tuple(
            sorted({condition[:2]: condition for _, condition in path}.values())
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return labels and statistics for the ``max_rows`` lowest-hash labelled texts, partitioned deterministically."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .distinct()
        .join(docs.select("id"), "id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(
        xxhash64(lit(seed), "id"), "id", "label"
    ).limit(max_rows)
    sort_key = struct(xxhash64(lit(seed), "id", "text").alias("draw"), "label")
    examples = with_statistics(
        docs.join(broadcast(sampled_labels), "id"), "text", sort_key
    ).distinct()
    examples = (
        examples.orderBy("row")
        .limit(max_rows)
        .repartition(_TRAINING_PARTITIONS)
        .sortWithinPartitions("row")
    )
    return checkpoint(examples.withColumn("label", col("row.label")).drop("row"))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 16,
    max_depth: int = 4,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules on a sample of at most ``max_training_rows`` labelled documents, using only text features.

    A larger ``l1_penalty`` leaves fewer rules, and ``max_depth`` limits the number of conditions per rule.
    """
    sample = _sample_training_data(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")),
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        ),
        max_training_rows,
        seed,
    )
    positive_rate = sample.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return RuleEnsemble(float("-inf" if positive_rate == 0 else "inf"), {})

    def assemble_features(columns: list) -> DataFrame:
        return sample.select(
            "label", array_to_vector(array(*columns)).alias("features")
        )

    feature_names = list(_build_text_statistics())
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    rules = sorted(
        set(
            parse_tree_rules(
                forest.fit(assemble_features(feature_names)).toDebugString,
                feature_names,
            )
        )
    )
    # The constant feature gets zero weight but allows the intercept to be fitted when no tree has found a split.
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=l1_penalty, maxIter=40, tol=1e-4
    )
    lasso_model = lasso.fit(assemble_features([*map(_evaluate_rule, rules), lit(0.0)]))
    weights = zip(rules, lasso_model.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    text_column: str = "text",
    output: str = "score",
) -> DataFrame:
    """Add each text's probability of good quality as the ``output`` column, replacing it if it exists."""
    return unpack_row(
        with_statistics(docs, text_column, pack_row()), **{output: model.probability()}
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep rows that score at least ``threshold``, leaving their columns unchanged."""
    return unpack_row(
        with_statistics(docs, text_column, pack_row()).filter(
            model.probability() >= threshold
        )
    )
