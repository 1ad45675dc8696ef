"""Model persistence: load pretrained models from the input tables, and save and load the models that jobs produce."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanscope.functions.features import FeaturePreprocessor
from loanscope.models.risk_model import MAX_BROADCAST_NODES, RiskModel
from loanscope.models.trees import LEAF, Trees
from loanscope.operators.preparation import deserialize_preparation
from loanscope.schema import FEATURES, MODEL, TABLE_TYPES, to_ddl
from loanscope.session import run_concurrently
from loanscope.sources.files import Location
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.tables import table_location

PRODUCTION_MODEL = "boosted"
MAX_MODEL_BYTES = 512 << 20

_SAVED_SCHEMA = pa.schema(
    {
        MODEL: pa.string(),
        "link": pa.string(),
        "base_margin": pa.float64(),
        "limiar": pa.float64(),
        "mediana_renda_mensal": pa.float64(),
        "top_cap_atrasos": pa.int32(),
        "top_cap_renda": pa.int32(),
        "codigos_sistema": pa.list_(pa.int32()),
        "fill_values": pa.list_(pa.float64()),
        "feature_names": pa.list_(pa.string()),
        "settings": pa.string(),
        "tree_id": pa.int64(),
    }
)


def load_stored_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> dict[str, RiskModel]:
    """Load the named models (all by default) from the risk_models and model_trees tables."""
    metadata_table, trees = run_concurrently(
        spark,
        lambda: _read_model_rows(spark, data_dir, "risk_models", names),
        lambda: _read_model_rows(spark, data_dir, "model_trees", names),
    )
    models = {
        row[MODEL]: _deserialize_model(row, trees)
        for row in metadata_table.sort_by(MODEL).to_pylist()
    }
    if missing := [name for name in names or () if name not in models]:
        raise ValueError(f"no stored model is named {', '.join(missing)}")
    return models


def load_production_model(spark: SparkSession, data_dir: str) -> RiskModel:
    return load_stored_models(spark, data_dir, [PRODUCTION_MODEL])[PRODUCTION_MODEL]


def load_stored_preprocessor(
    spark: SparkSession, data_dir: str, name: str = PRODUCTION_MODEL
) -> FeaturePreprocessor:
    """Load a stored model's preprocessor without reading its trees."""
    metadata_rows = _read_model_rows(spark, data_dir, "risk_models", [name]).to_pylist()
    if not metadata_rows or metadata_rows[0]["mediana_renda_mensal"] is None:
        raise ValueError(f"no preparation parameters are stored for model {name}")
    return deserialize_preparation(metadata_rows[0])


def save_models(folder: OutputFolder, name: str, models: Iterable[RiskModel]) -> None:
    """Write models, each with its preprocessor and threshold, as one table with a row per tree."""
    save_in_parts(folder, name, [list(models)])


def save_in_parts(
    folder: OutputFolder, name: str, batches: Iterable[Sequence[RiskModel]]
) -> None:
    """Like ``save_models``, but takes ``batches`` that each hold the next trees of one or more models."""

    def serialize_batches() -> Iterator[DataFrame]:
        n_saved = Counter()
        for parts in batches:
            yield folder.spark.createDataFrame(
                pa.concat_tables(
                    _serialize_model(part, n_saved[part.name]) for part in parts
                )
            )
            n_saved.update({part.name: len(part.trees) for part in parts})

    folder.write_table_in_parts(name, serialize_batches())


def load_models(location: Location) -> dict[str, RiskModel]:
    """Load all models from one version of a table written by ``save_models``."""
    return _deserialize_models(
        location.spark.read.parquet(_validated_path(location)).toArrow()
    )


def load_in_parts(
    location: Location, nodes_per_batch: int = MAX_BROADCAST_NODES
) -> Iterator[list[RiskModel]]:
    """Load saved models of any size, yielding batches of partial models with about ``nodes_per_batch`` nodes in total."""
    trees_df = location.spark.read.parquet(location.path)
    batches, n_nodes = {}, 0
    for name, tree_id, size in sorted(
        trees_df.select(MODEL, "tree_id", F.size("nodes.cover")).collect()
    ):
        batches.setdefault(n_nodes // nodes_per_batch, {}).setdefault(name, []).append(
            tree_id
        )
        n_nodes += size
    for batch in batches.values():
        predicates = (
            (col(MODEL) == name) & col("tree_id").between(ids[0], ids[-1])
            for name, ids in batch.items()
        )
        yield list(
            _deserialize_models(
                trees_df.filter(reduce(or_, predicates)).toArrow()
            ).values()
        )


def save_and_reload(
    folder: OutputFolder, name: str, models: Sequence[RiskModel]
) -> list[RiskModel]:
    """Save models and return the reloaded copies. Raise ``ValueError`` if the round trip changes a fingerprint."""
    save_models(folder, name, models)
    reloaded = load_models(folder.current(name))
    if changed := [
        model.name
        for model in models
        if fingerprint(model) != fingerprint(reloaded[model.name])
    ]:
        raise ValueError(f"saving changed the models {', '.join(changed)}")
    return [reloaded[model.name] for model in models]


def fingerprint(model: RiskModel) -> str:
    """Hash everything that determines a model's scores, explanations and decisions. Stable across save and load."""
    digest = hashlib.sha256(
        repr(
            (model.link, model.base_margin, model.preparation, model.threshold)
        ).encode()
    )
    nodes = _nest(model.trees, model.feature_names).flatten()
    numeric_fields = [
        nodes.field(field)
        for field in ("cut", "yes_node", "no_node", "leaf_value", "cover")
    ]
    for values in (
        pc.index_in(nodes.field("feature"), pa.array(model.feature_names)),
        *numeric_fields,
    ):
        digest.update(values.fill_null(LEAF).to_numpy().tobytes())
    return digest.hexdigest()[:16]


def _validated_path(location: Location) -> str:
    if (size := location.size()) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{location} has {size:,} bytes, too many to load at once; use load_in_parts"
        )
    return location.path


def _read_model_rows(
    spark: SparkSession, data_dir: str, table: str, names: Sequence[str] | None
) -> pa.Table:
    df = spark.read.schema(to_ddl(TABLE_TYPES[table])).parquet(
        _validated_path(table_location(spark, data_dir, table))
    )
    return (df if names is None else df.filter(col(MODEL).isin(*names))).toArrow()


def _deserialize_models(trees: pa.Table) -> dict[str, RiskModel]:
    metadata_by_name = {
        row[MODEL]: row for row in trees.drop_columns("nodes").to_pylist()
    }
    return {
        name: _deserialize_model(metadata, trees)
        for name, metadata in metadata_by_name.items()
    }


def _deserialize_model(metadata: Mapping, all_trees: pa.Table) -> RiskModel:
    name = metadata[MODEL]
    model_trees = all_trees.filter(pc.field(MODEL) == name).sort_by("tree_id")
    if not model_trees.num_rows:
        raise ValueError(f"model {name} has no trees")
    if tuple(metadata.get("feature_names", FEATURES)) != FEATURES:
        raise ValueError(
            f"model {name} reads other features, or reads them in another order, than preparation makes"
        )
    return RiskModel(
        name=name,
        preparation=deserialize_preparation(metadata),
        trees=_flatten(model_trees["nodes"].combine_chunks()),
        link=metadata["link"],
        base_margin=metadata["base_margin"],
        threshold=metadata["limiar"],
        settings=metadata.get("settings"),
    )


def _serialize_model(model: RiskModel, first_tree_id: int) -> pa.Table:
    preprocessor = model.preparation
    metadata = {
        MODEL: model.name,
        "link": model.link,
        "base_margin": model.base_margin,
        "limiar": model.threshold,
        "mediana_renda_mensal": preprocessor.median_income,
        "top_cap_atrasos": preprocessor.delay_cap,
        "top_cap_renda": preprocessor.income_cap,
        "codigos_sistema": preprocessor.system_codes,
        "fill_values": preprocessor.fill_values,
        "feature_names": model.feature_names,
        "settings": model.settings,
    }
    tree_ids = range(first_tree_id, first_tree_id + len(model.trees))
    table = pa.Table.from_pylist(
        [{**metadata, "tree_id": tree_id} for tree_id in tree_ids], _SAVED_SCHEMA
    )
    return table.append_column("nodes", _nest(model.trees, model.feature_names))


def _flatten(nested: pa.ListArray) -> Trees:
    """Build ``Trees`` from one node list per tree, where child indices are relative to that list."""
    nodes = nested.flatten()
    sizes = nested.value_lengths().to_numpy()
    roots = (np.cumsum(sizes) - sizes).astype(np.int32)
    if unknown := set(nodes.field("feature").drop_null().unique().to_pylist()) - set(
        FEATURES
    ):
        raise ValueError(
            f"trees split on unknown features: {', '.join(sorted(unknown))}"
        )

    def field_to_numpy(field: str) -> np.ndarray:
        return nodes.field(field).fill_null(0).to_numpy()

    return Trees(
        roots=roots,
        feature=pc.index_in(nodes.field("feature"), pa.array(FEATURES))
        .fill_null(LEAF)
        .to_numpy()
        .astype(np.int8),
        cut=field_to_numpy("cut"),
        yes=field_to_numpy("yes_node") + roots.repeat(sizes),
        no=field_to_numpy("no_node") + roots.repeat(sizes),
        value=field_to_numpy("leaf_value"),
        cover=field_to_numpy("cover"),
        gain=(
            field_to_numpy("gain")
            if "gain" in nodes.type.names and not nodes.field("gain").null_count
            else None
        ),
    )


def _nest(trees: Trees, feature_names: Sequence[str]) -> pa.ListArray:
    """Return each tree's reachable nodes in breadth-first order. The inverse of ``_flatten``."""
    nodes, tree_ids = map(np.concatenate, zip(*trees.levels(), strict=True))
    nodes = nodes[np.argsort(tree_ids, kind="stable")]
    sizes = np.bincount(tree_ids)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    local_index = np.zeros(len(trees.feature), np.int32)
    local_index[nodes] = np.arange(len(nodes)) - offsets[:-1].repeat(sizes)

    is_leaf = trees.feature[nodes] == LEAF
    fields = {
        "feature": pa.array(feature_names).take(
            pa.array(trees.feature[nodes], mask=is_leaf)
        ),
        "cut": pa.array(trees.cut[nodes], mask=is_leaf),
        "yes_node": pa.array(local_index[trees.yes[nodes]], mask=is_leaf),
        "no_node": pa.array(local_index[trees.no[nodes]], mask=is_leaf),
        "leaf_value": pa.array(trees.value[nodes], mask=~is_leaf),
        "cover": pa.array(trees.cover[nodes]),
        "gain": (
            pa.nulls(len(nodes), pa.float64())
            if trees.gain is None
            else pa.array(trees.gain[nodes])
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
