"""Check that learners match reference implementations and are independent of partitioning."""

from dataclasses import replace

import numpy as np
import pytest

from loanscope.models.scoring import margins, score
from loanscope.models.trees import LEAF
from loanscope.schema import CLIENT, LABEL
from loanscope.session import checkpoint, get_work_dir
from loanscope.sources.tables import read_table
from loanscope.training.blocks import MAX_BLOCK_ROWS, PartitionLayout
from tests.tables import make_applicant, create_input_df


@pytest.fixture(scope="module")
def coarse_rows(spark):
    """Return synthetic applicants with low-cardinality features, so that binning is lossless."""
    rng = np.random.default_rng(5)
    rows = []
    for client in range(1500):
        age = 20 + 5 * rng.integers(10)
        utilization = rng.integers(12) / 10
        n_late_payments = rng.poisson(0.5)
        is_default = rng.random() < 1 / (
            1 + np.exp(2 + age / 40 - 2 * utilization - n_late_payments)
        )
        rows.append(
            make_applicant(
                client,
                int(is_default),
                idade=age,
                uso_limite_rotativo=utilization,
                atrasos_30_59_dias=n_late_payments,
            )
        )
    return checkpoint(create_input_df(spark, "applicants", rows))


def collect_scored_arrays(df, model):
    columns = (
        model.preparation.vector().alias("x"),
        LABEL,
        margins(df.sparkSession, [model])[0].alias("margin"),
    )
    scored = df.select(CLIENT, *columns).toPandas().sort_values(CLIENT)
    return np.stack(scored.x), scored[LABEL].to_numpy(), scored.margin.to_numpy()


def leaves(trees):
    return np.concatenate(
        [nodes[trees.feature[nodes] == LEAF] for nodes, _ in trees.levels()]
    )


@pytest.mark.parametrize("n_rows", [1, 7500, 75_000, 10**7, 10**12])
@pytest.mark.parametrize(
    ("n_learners", "n_slots"), [(1, 1), (1, 8), (5, 8), (410, 8), (180, 4000)]
)
def test_partition_layout_is_within_bounds_at_any_scale(n_rows, n_learners, n_slots):
    layout = PartitionLayout.for_work(n_rows, n_learners, n_slots)
    assert n_rows / layout.n_blocks <= MAX_BLOCK_ROWS
    assert 1 <= layout.n_shards <= layout.n_blocks and 1 <= layout.n_lanes <= n_learners
