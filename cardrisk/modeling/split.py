"""Deterministic, seeded splits that depend only on row keys, never on row order or partitioning."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Fraction of each class to hold out, and the seed used to select those rows.
HOLDOUT_SHARE = 0.35
SPLIT_SEED = 40

_BITS_PER_PASS = 10
_MAX_COLLECTED_ROWS = 5_000


def holdout_flag(
    labelled_df: DataFrame, fraction: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED
) -> Column:
    """Return a stratified holdout flag, true for exactly `fraction` of each label (0 and 1), to the nearest row.

    The rows with the lowest txkey hashes are held out. Successively finer hash histograms locate each
    label's cutoff, until the bucket containing it is small enough to collect. No rows are sorted or
    shuffled, and a trillion rows take four narrow passes.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), "txkey"), 1)
    hashed_df = labelled_df.filter(col("label").isin(0, 1)).select(
        "label", key_hash.alias("draw"), "txkey"
    )

    candidates_df, ranks, in_holdout = hashed_df, None, lit(False)
    for shift in range(63 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = shiftright("draw", shift)
        cells = sorted(
            candidates_df.groupBy("label", prefix.alias("span"))
            .agg(count("*").alias("size"))
            .collect()
        )
        ranks = ranks or _compute_holdout_sizes(cells, fraction)
        if not ranks:
            return in_holdout
        cutoff_cells = {
            label: _find_cell_by_rank(cells, label, rank)
            for label, rank in ranks.items()
        }
        ranks = {label: rank for label, (_, rank) in cutoff_cells.items()}
        cutoff_prefix = coalesce(
            *[
                when(col("label") == label, cell.span)
                for label, (cell, _) in cutoff_cells.items()
            ]
        )
        candidates_df = hashed_df.filter(prefix == cutoff_prefix)
        if all(cell.size <= _MAX_COLLECTED_ROWS for cell, _ in cutoff_cells.values()):
            break

    candidate_rows = sorted(candidates_df.collect())
    for label, rank in ranks.items():
        cutoff = [row for row in candidate_rows if row.label == label][rank - 1]
        within_cutoff = (key_hash < cutoff.draw) | (
            (key_hash == cutoff.draw) & (col("txkey") <= cutoff.txkey)
        )
        in_holdout |= col("label").eqNullSafe(label) & within_cutoff
    return in_holdout


def _compute_holdout_sizes(cells: list[Row], fraction: float) -> dict[int, int]:
    sizes = {
        label: int(
            fraction * sum(cell.size for cell in cells if cell.label == label) + 0.5
        )
        for label in (0, 1)
    }
    return {label: size for label, size in sizes.items() if size}


def _find_cell_by_rank(cells: list[Row], label: int, rank: int) -> tuple[Row, int]:
    """Return the histogram cell containing the label's row at `rank`, and that row's rank within the cell."""
    for cell in cells:
        if cell.label == label:
            if rank <= cell.size:
                return cell, rank
            rank -= cell.size
    raise ValueError("the holdout share must lie between 0 and 1")


def card_fold(fold_count: int, seed: int = SPLIT_SEED) -> Column:
    """Return a zero-based fold index shared by all rows of a card. Rows without a card are assigned by txkey."""
    group_key = coalesce(
        concat(lit("card:"), col("cano")), concat(lit("txn:"), col("txkey"))
    )
    return pmod(xxhash64(lit(seed), group_key), lit(fold_count)).cast("int")
