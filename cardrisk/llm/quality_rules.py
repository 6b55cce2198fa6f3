"""Filter out documents that are statistical outliers for their language and source, using only built-in functions.

Two base rules reject texts that are too short or too repetitive. The statistics of the remaining texts are transformed
into a feature vector that is approximately normally distributed for prose. Each language and source gets a robust
estimate of location and scatter (`robust_scatter`), which low-quality texts cannot skew, and documents too far from
that estimate are rejected.

Null text is treated as empty and fails the base rules. Each text is processed whole, using memory proportional to its
length; long texts are not penalized. A null language or source forms its own group. Texts are deduplicated before
fitting so that copies cannot dominate an estimate, and duplicate rows get the same result. IDs may be null, empty input
returns no rows, and other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    to_json,
    when,
)

from cardrisk.llm.corpus import (
    ROW_KEY,
    wrap_rows_in_struct,
    row_key_columns,
    filter_candidate_rows,
    text_or_empty,
)
from cardrisk.llm.robust_scatter import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
    join_estimates,
)
from cardrisk.llm.text_statistics import text_statistics
from cardrisk.operators.groups import Groups
from cardrisk.sources.scratch import materialize

# Feature expressions, each mapped to the minimum spread tolerated regardless of the other documents.
# The arcsine square root transform stabilizes the variance of proportions, even very small ones.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_words))": 0.04,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

# Peer group levels in fallback order. A document is compared with the first group that is large enough.
_PEER_GROUP_COLUMNS = {
    "source": ("lang", "source"),
    "language": ("lang",),
    "corpus": (),
}


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the base rules and outlier detection.

    `support` is the fraction of a group assumed to be prose. The rejection threshold is the distance that contains a
    `coverage` fraction of normally distributed vectors. A peer group needs at least `fewest_peers` distinct texts.
    """

    fewest_words: int = 20
    most_repeat_percent: int = 30
    support: float = 0.75
    coverage: float = 0.9999
    fewest_peers: int = 25

    def fails_base_rules(self) -> Column:
        too_repetitive = 100 * col("n_repeat_words") > self.most_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < max(self.fewest_words, 1)) | too_repetitive


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics`, `base_failed` and `kept`. Requires `lang` and `source` columns.

    `distance` is the Mahalanobis distance from the group named in `peers`: the source within the language, falling
    back to the language and then the corpus if a group is too small. Both are null if a base rule failed. They are
    also null if even the corpus is too small, in which case the document is kept.
    """
    return _compute_quality_flags(documents, settings).drop(
        *ROW_KEY, *_PEER_GROUP_COLUMNS
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    rejected = materialize(
        _compute_quality_flags(documents, settings)
        .filter("NOT kept")
        .select(*ROW_KEY, "source")
        .distinct()
    )
    rows = wrap_rows_in_struct(documents, *row_key_columns(), *_peer_group_keys())
    return filter_candidate_rows(
        rows, rejected, lambda df: df.join(rejected, rejected.columns, "left_anti")
    )


def _peer_group_keys() -> list[Column]:
    """Build a key column for each peer group level. JSON encoding keeps composite keys and nulls unambiguous."""
    return [
        to_json(
            array(lit(level), *[col(name).cast("string") for name in col_names])
        ).alias(level)
        for level, col_names in _PEER_GROUP_COLUMNS.items()
    ]


def _compute_quality_flags(
    documents: DataFrame, settings: QualitySettings
) -> DataFrame:
    key_cols = [*row_key_columns(), *_peer_group_keys(), col("doc_id").cast("bigint")]
    stats = materialize(
        documents.select(*key_cols, inline(array(text_statistics(text_or_empty()))))
    )
    failed = settings.fails_base_rules()
    rows = stats.withColumns(
        {
            "base_failed": failed,
            "point": when(~failed, array(*map(expr, QUALITY_FEATURES))),
        }
    )

    distinct_texts = (
        rows.filter("NOT base_failed")
        .select(*_PEER_GROUP_COLUMNS, "variant", "point")
        .distinct()
    )
    points = distinct_texts.select(
        explode(array(*_PEER_GROUP_COLUMNS)).alias("group"), "point"
    )
    estimates = fit_mcd(points, list(QUALITY_FEATURES.values()), settings.support)
    baselines = estimates.filter(col("size") >= settings.fewest_peers)

    for level, groups in zip(
        _PEER_GROUP_COLUMNS,
        Groups.several(
            stats, [[level] for level in _PEER_GROUP_COLUMNS], spread_by=ROW_KEY
        ),
    ):
        baseline_col = struct(lit(level).alias("peers"), "estimate").alias(
            f"of_{level}"
        )
        rows = join_estimates(
            groups.over(rows),
            baselines.select(col("group").alias(level), baseline_col),
            "left",
        )
    selected_baseline = when(
        ~col("base_failed"), coalesce(*[f"of_{level}" for level in _PEER_GROUP_COLUMNS])
    )
    scored = rows.withColumns(
        {"peers": selected_baseline["peers"], "estimate": selected_baseline["estimate"]}
    )
    scored = scored.withColumn(
        "distance", sqrt(F.abs(squared_mahalanobis_distance(len(QUALITY_FEATURES))))
    )

    max_distance = chi_square_quantile(settings.coverage, len(QUALITY_FEATURES)) ** 0.5
    is_kept = ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True))
    return scored.select(
        *stats.columns, "base_failed", is_kept.alias("kept"), "distance", "peers"
    )
