"""Stratified train/holdout split and cross-validation folds.

Each applicant gets a split hash (the ``draw`` column), the MD5 of the seed and the client id. Within each label, the
lowest quarter of the hashes forms the holdout, and the remaining rows are assigned to folds round-robin in hash order.
Proportions are exact, and assignments are independent of row order and file layout.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring, when

from loanscope.functions.arithmetic import percent, safe_divide
from loanscope.operators.reports import sum_with_empty_groups
from loanscope.operators.running import RANGE_ID, running_sums
from loanscope.schema import CLIENT, HOLDOUT, LABEL, SPLIT, TRAIN, require_columns
from loanscope.sources.tables import collect_small

SEED = 42
HOLDOUT_SHARE = 0.25
N_FOLDS = 5

# Hash prefix length, in hex digits, for the first pass, and the digits added by each later pass.
INITIAL_PREFIX_LENGTH = 3
DIGITS_PER_PASS = 4

_HASH_LENGTH = 32
_ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class Stratum:
    """Row counts and cutoff for one label: hashes up to and including ``last_holdout_draw`` are in the holdout."""

    n_rows: int
    n_holdout: int
    last_holdout_draw: str


@dataclass(frozen=True)
class Split:
    """Per-label hash cutoffs that assign each row to train or holdout independently, without a shuffle."""

    strata: dict[int, Stratum]
    seed: int = SEED

    def n_train(self, label: int | None = None) -> int:
        """Return the number of train rows for ``label``, or for all labels if it is None."""
        return sum(
            s.n_rows - s.n_holdout
            for stratum_label, s in self.strata.items()
            if label in (None, stratum_label)
        )

    def is_holdout(self) -> Column:
        when_clauses = " ".join(
            f"WHEN {label} THEN '{s.last_holdout_draw}'"
            for label, s in self.strata.items()
        )
        return expr(
            f"{_split_hash_sql(self.seed)} <= CASE {LABEL} {when_clauses} END"
            if when_clauses
            else "false"
        )

    def assign(self, applicants: DataFrame) -> DataFrame:
        """Add the split column ``conjunto``: 'train' or 'holdout'."""
        return applicants.withColumn(
            SPLIT, when(self.is_holdout(), HOLDOUT).otherwise(TRAIN)
        )

    def train(self, applicants: DataFrame) -> DataFrame:
        return applicants.filter(~self.is_holdout())

    def holdout(self, applicants: DataFrame) -> DataFrame:
        return applicants.filter(self.is_holdout())

    def train_with_folds(
        self, applicants: DataFrame, n_folds: int = N_FOLDS
    ) -> DataFrame:
        """Return the train rows with a ``fold`` column. Within a label, fold sizes differ by at most one row."""
        # Hashes are uniformly distributed, so their prefixes give balanced ranges without sampling the data.
        prefix_length = max(
            2, math.ceil(math.log(max(self.n_train() / _ROWS_PER_RANGE, 1), 16))
        )
        hashed = self.train(applicants).selectExpr(
            "*", f"{_split_hash_sql(self.seed)} AS draw", "1L AS dealt"
        )
        bucketed = hashed.withColumn(RANGE_ID, substring("draw", 1, prefix_length))
        ranked = running_sums(bucketed, [LABEL], ["draw", CLIENT], ["dealt"])
        return ranked.select(
            *applicants.columns, expr(f"int(dealt_before % {n_folds}) AS fold")
        )

    def assign_with_folds(
        self, applicants: DataFrame, n_folds: int = N_FOLDS
    ) -> DataFrame:
        """Add the ``conjunto`` and ``fold`` columns; ``fold`` is null for holdout rows."""
        train = self.train_with_folds(applicants, n_folds).withColumn(SPLIT, lit(TRAIN))
        holdout = self.holdout(applicants).withColumn(SPLIT, lit(HOLDOUT))
        return train.unionByName(holdout, allowMissingColumns=True)


def find_split(
    applicants: DataFrame, holdout_share: float = HOLDOUT_SHARE, seed: int = SEED
) -> Split:
    """Find each label's holdout cutoff by counting progressively longer hash prefixes.

    Each pass reads two columns and returns at most 65,536 counts per label; two passes suffice for 250 million rows.
    """
    require_columns(applicants, [CLIENT, LABEL], "applicants")
    hashes = applicants.selectExpr(LABEL, f"{_split_hash_sql(seed)} AS draw")

    counts = _count_prefixes(hashes, f"left(draw, {INITIAL_PREFIX_LENGTH})")
    sizes = {
        label: sum(prefix_counts.values()) for label, prefix_counts in counts.items()
    }
    if not sizes.keys() <= {0, 1}:
        raise ValueError(f"{LABEL} must be 0 or 1 in every row")
    n_holdout = {
        label: math.floor(size * holdout_share + 0.5) for label, size in sizes.items()
    }

    cutoffs = dict.fromkeys(sizes, "")
    ranks = {label: rank for label, rank in n_holdout.items() if rank > 0}
    while ranks:
        when_clauses = []
        for label in list(ranks):
            prefix, size, ranks[label] = _prefix_at_rank(counts[label], ranks[label])
            if len(prefix) == _HASH_LENGTH:
                cutoffs[label] = prefix
                del ranks[label]
            else:
                length = (
                    _HASH_LENGTH
                    if size <= 16**DIGITS_PER_PASS
                    else len(prefix) + DIGITS_PER_PASS
                )
                when_clauses.append(
                    f"WHEN {LABEL} = {label} AND startswith(draw, '{prefix}') THEN left(draw, {length})"
                )
        if when_clauses:
            counts = _count_prefixes(hashes, f"CASE {' '.join(when_clauses)} END")
    return Split(
        {
            label: Stratum(sizes[label], n_holdout[label], cutoffs[label])
            for label in sizes
        },
        seed,
    )


def positive_weight(n_payers: int, n_defaulters: int) -> float | None:
    """Return payers per defaulter, rounded half up to two decimals. Integer arithmetic keeps the rounding exact."""
    return (
        (200 * n_payers + n_defaulters) // (2 * n_defaulters) / 100
        if n_defaulters
        else None
    )


def split_balance(assigned: DataFrame) -> DataFrame:
    """Return the size and default rate of 'train', 'holdout' and 'all', plus the prior and class weights of 'train'."""
    counts = assigned.groupBy(SPLIT).agg(
        expr("count(*) AS n_rows"), expr(f"count_if({LABEL} = 1) AS n_defaulters")
    )
    counts_with_all = counts.withColumn(SPLIT, expr(f"explode(array({SPLIT}, 'all'))"))
    split_totals = sum_with_empty_groups(
        counts_with_all, [SPLIT], [(TRAIN,), (HOLDOUT,), ("all",)]
    )
    payers_sql = "(n_rows - n_defaulters)"
    weights = {
        "prior": safe_divide("n_defaulters", "n_rows"),
        "positive_weight": expr(
            f"((200 * {payers_sql} + n_defaulters) DIV nullif(2 * n_defaulters, 0)) / 100"
        ),
        "balanced_payer": safe_divide("n_rows", f"2 * {payers_sql}"),
        "balanced_defaulter": safe_divide("n_rows", "2 * n_defaulters"),
    }
    return split_totals.select(
        "*",
        percent("n_rows", F.max("n_rows").over(Window.partitionBy())).alias(
            "share_pct"
        ),
        percent("n_defaulters", "n_rows").alias("default_pct"),
        *(
            when(col(SPLIT) == TRAIN, weight).alias(name)
            for name, weight in weights.items()
        ),
    )


def _split_hash_sql(seed: int) -> str:
    return f"md5(concat('{int(seed)}:', string({CLIENT})))"


def _count_prefixes(hashes: DataFrame, prefix_sql: str) -> dict[int, dict[str, int]]:
    prefixes = hashes.selectExpr(LABEL, f"{prefix_sql} AS prefix").filter(
        "prefix IS NOT NULL"
    )
    counts = defaultdict(dict)
    for row in collect_small(prefixes.groupBy(LABEL, "prefix").count()).to_pylist():
        counts[row[LABEL]][row["prefix"]] = row["count"]
    return counts


def _prefix_at_rank(counts: dict[str, int], rank: int) -> tuple[str, int, int]:
    """Return the prefix of the hash at the 1-based ``rank``, that prefix's count, and the rank within the prefix."""
    for prefix in sorted(counts):
        if rank <= counts[prefix]:
            return prefix, counts[prefix], rank
        rank -= counts[prefix]
    raise RuntimeError("the applicants changed while they were being split")
