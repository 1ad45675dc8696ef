"""Helpers for building test input tables. All applicants, requests and malformed lines are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanscope.schema import (
    APPLICANT_TYPES,
    CLIENT,
    DELAYS,
    FEATURES,
    INPUTS,
    LABEL,
    REQUEST,
    TABLE_TYPES,
    to_ddl,
)
from loanscope.sources.tables import small_table

LOW_RISK_INPUTS = dict(
    zip(INPUTS, (58, 8500.0, 1.0, 0.03, 0.2, 7, 1, 0, 0, 0), strict=True)
)
HIGH_RISK_INPUTS = dict(
    zip(INPUTS, (27, 1800.0, 3.0, 1.2, 0.9, 9, 0, 3, 2, 2), strict=True)
)
BASE_TIMESTAMP = datetime(2023, 6, 15, 12, tzinfo=UTC)
CSV_HEADER = ",".join(APPLICANT_TYPES)

# Data lines to parse against CSV_HEADER, mapped to their expected status.
CSV_EDGE_CASES = {
    "1,0,40,3000.5,2,0.3,0.4,5,1,0,0,0": "ok",
    " 2 ,1,40,NA,,3e-1,4E+0,5,1,98,96,-1\r": "ok",
    "-9223372036854775808,-0,007,0,0,0,0,0,0,0,0,2147483647": "ok",
    "3,2,40,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "4,0,NA,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "5,0,40.0,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "6,0,40,1e999,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "7,0,40,NaN,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "8,0,40,3000.,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "9,0,+40,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "10,0,40,3000d,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "11,0,40\t,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "12,0,\N{ARABIC-INDIC DIGIT FOUR}0,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    "13,0,40,3000,2,0.3,0.4,5,1,0,0,2147483648": "bad_value",
    "9223372036854775808,0,40,3000,2,0.3,0.4,5,1,0,0,0": "bad_value",
    ",,,,,,,,,,,": "bad_value",
    CSV_HEADER: "bad_value",
    "14,0,40,3000,5,2,0.3,0.4,5,1,0,0,0": "field_count",
    "15,0,40": "field_count",
}


def make_applicant(client: int, label: int = 0, **overrides) -> dict:
    return {CLIENT: client, LABEL: label, **LOW_RISK_INPUTS, **overrides}


def make_request(
    request_id: int,
    client: int | None = 1,
    event_time: datetime = BASE_TIMESTAMP,
    **overrides,
) -> dict:
    metadata = {
        REQUEST: request_id,
        CLIENT: client,
        "submitted_at": event_time,
        "received_at": event_time + timedelta(seconds=2),
    }
    return {
        **metadata,
        "usuario": "an1",
        "uf": "SP",
        **LOW_RISK_INPUTS,
        "observacao": None,
        **overrides,
    }


def make_outcome_report(request_id: int, offset_days: int, label: int | None) -> dict:
    return {
        REQUEST: request_id,
        "reported_at": BASE_TIMESTAMP + timedelta(days=offset_days),
        LABEL: label,
    }


def create_input_df(spark, table: str, rows: list[dict]):
    """Create a DataFrame from the rows using the input table's schema."""
    column_types = TABLE_TYPES[table]
    return small_table(
        spark,
        [[row[name] for name in column_types] for row in rows],
        to_ddl(column_types),
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_rows(
    schema_source_dir: str, table: str, rows: list[dict], path: Path
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pq.read_schema(f"{schema_source_dir}/{table}.parquet")
        ),
        path,
    )


def write_tables(source_dir: str, target: Path, **overrides: list[dict] | None) -> str:
    """Copy the input tables, replacing the rows of those in `overrides`. Tables set to None are skipped."""
    for table in TABLE_TYPES:
        rows = overrides[table] if table in overrides else read_rows(source_dir, table)
        if rows is not None:
            write_rows(source_dir, table, rows, target / f"{table}.parquet")
    return str(target)


def write_edge_case_tables(source_dir: str, target: Path) -> str:
    """Copy the input tables, adding hot keys, large duplicate groups, ties, nulls and boundary values."""
    extra_rows = {
        "applicants": _make_edge_case_applicants(),
        "applicant_lines": _make_edge_case_lines(),
        "credit_requests": _make_edge_case_requests(),
        "loan_outcomes": _make_edge_case_reports(),
        "backtest_scores": _make_edge_case_scores(),
    }
    tables = {
        table: (read_rows(source_dir, table) + rows)[::-1]
        for table, rows in extra_rows.items()
    }
    return write_tables(source_dir, target, **tables)


def _make_edge_case_applicants() -> list[dict]:
    duplicates = [
        make_applicant(1000 + i, int(i % 40 == 0), renda_mensal=None)
        for i in range(500)
    ]
    edge_cases = [
        {"dependentes": -1.0},
        {"renda_mensal": 0.0, "razao_divida": 3.0},
        {"renda_mensal": -5.0, "dependentes": None},
        {"renda_mensal": 9e6, "uso_limite_rotativo": 5e4},
        {"uso_limite_rotativo": 1e-300},
        dict(zip(DELAYS, (96, 98, 97), strict=True)),
        dict(zip(DELAYS, (-70_000, 90, 21), strict=True)),
        *({"idade": age} for age in (0, 17, 18, 25, 26, 60, 61, 120)),
    ]
    return duplicates + [
        make_applicant(i - 5, i % 2, **overrides)
        for i, overrides in enumerate(edge_cases * 3)
    ]


def _make_edge_case_lines() -> list[dict]:
    files = {
        "broken.csv": [
            "\N{ZERO WIDTH NO-BREAK SPACE}" + CSV_HEADER + "\r",
            *CSV_EDGE_CASES,
            "",
            " \r",
        ],
        "twice.csv": [
            "idade, " + CSV_HEADER,
            "33,1,1,99,,,0.5,0.5,1,1,0,0,0",
            "34,1000,1,99,,,0.5,0.5,1,1,0,0,0",
        ],
        "same.csv": [CSV_HEADER, "1001,0,58,,1,0.03,0.2,7,1,0,0,0"],
        "blank_header.csv": ["", CSV_HEADER],
        "header_only.csv": [CSV_HEADER],
        "hot.csv": [
            CSV_HEADER,
            *(f"77,0,{20 + i % 50},100,0,0,0,0,0,0,0,0" for i in range(200)),
        ],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_id": i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]


def _make_edge_case_requests() -> list[dict]:
    month_end = datetime(2023, 3, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    hot_key_requests = [
        make_request(
            5000 - i,
            7,
            BASE_TIMESTAMP + timedelta(milliseconds=700 * (i // 3)),
            **(HIGH_RISK_INPUTS if i % 4 == 0 else LOW_RISK_INPUTS),
        )
        for i in range(1200)
    ]
    edge_cases = [
        make_request(2, 2, month_end, **HIGH_RISK_INPUTS, uf=" rj "),
        make_request(
            3, 2, month_end + timedelta(microseconds=1), renda_mensal=0.0, uf=""
        ),
        make_request(
            4,
            2,
            month_end + timedelta(microseconds=1),
            renda_mensal=None,
            uf=None,
            usuario=None,
        ),
        make_request(5, None, idade=18, renda_mensal=5e6, observacao='a;"b"\nçã'),
        make_request(
            6,
            3,
            idade=None,
            razao_divida=None,
            atrasos_30_59_dias=None,
            dependentes=-1.0,
        ),
        make_request(7, 3, idade=111, renda_mensal=-1.0, atrasos_60_89_dias=99),
        make_request(
            8,
            4,
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
            **dict.fromkeys(DELAYS, 98),
        ),
        make_request(9, 5, datetime(2024, 2, 29, tzinfo=UTC), idade=3),
    ]
    return (
        hot_key_requests
        + [make_request(1, 2, **HIGH_RISK_INPUTS)] * 1500
        + edge_cases * 2
    )


def _make_edge_case_reports() -> list[dict]:
    conflicts = [
        make_outcome_report(2, 9, 0),
        make_outcome_report(2, 9, 1),
        make_outcome_report(3, 5, 1),
        make_outcome_report(3, 6, 0),
        make_outcome_report(3, 7, None),
    ]
    unusable = [
        make_outcome_report(4, 1, None),
        make_outcome_report(6, 1, 1),
        make_outcome_report(-1, 1, 1),
    ]
    return (
        [make_outcome_report(1, day % 90, day % 2) for day in range(400)]
        + conflicts
        + unusable
        + [make_outcome_report(8, -20_000, 1)]
    )


def _make_edge_case_scores() -> list[dict]:
    def make_scores(
        model: str, splits: tuple[str, ...], proba, label=lambda i: int(i % 7 < 2)
    ) -> list[dict]:
        return [
            {
                "loan_id": i,
                "modelo": model,
                "familia": "odd",
                "conjunto": splits[i % len(splits)],
                "fold": (
                    i % 5 if splits[i % len(splits)] == "train" and i % 31 else None
                ),
                LABEL: label(i),
                "proba": proba(i),
            }
            for i in range(404)
        ]

    all_splits = ("train", "holdout")
    return [
        *make_scores("on_thresholds", all_splits, lambda i: i % 101 / 100),
        *make_scores(
            "crowded",
            all_splits,
            lambda i: 0.3 + (i * 37 % 404 - 150 * (i % 7)) * 1e-13,
        ),
        *make_scores("constant", all_splits, lambda i: 0.5),
        *make_scores("constant_too", all_splits, lambda i: 0.5),
        *make_scores("no_defaulters", all_splits, lambda i: i / 404, label=lambda i: 0),
        *make_scores("no_payers", all_splits, lambda i: i / 404, label=lambda i: 1),
        *make_scores("train_only", ("train",), lambda i: i / 1e4),
        *make_scores("holdout_only", ("holdout",), lambda i: 1 - i / 1e4),
        *make_scores("failed", all_splits, lambda i: None),
    ]


def make_random_tree(rng, depth: int) -> list[dict]:
    """Build a random decision tree using only four features, so that features repeat along its paths."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append(
            {
                "feature": None,
                "leaf_value": rng.normal(),
                "cover": float(rng.integers(1, 90)),
            }
        )
        if remaining_depth and (remaining_depth > depth - 2 or rng.random() < 0.8):
            yes_node = build_subtree(remaining_depth - 1)
            no_node = build_subtree(remaining_depth - 1)
            split = {
                "feature": FEATURES[rng.integers(4)],
                "cut": float(rng.integers(5)),
            }
            nodes[node_id] = {
                **split,
                "yes_node": yes_node,
                "no_node": no_node,
                "cover": nodes[yes_node]["cover"] + nodes[no_node]["cover"],
            }
        return node_id

    build_subtree(depth)
    return nodes
