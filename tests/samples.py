"""Test data and builders. All people, cards, merchants and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.operators.features import FEATURES
from txnrisk.schemas import (
    HISTORY_TABLES,
    NUMBERED_TRANSACTION,
    STANDARD_TABLES,
    TRANSACTION,
)

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 2, 8, tzinfo=timezone.utc)
CSV_HEADER = ",".join(TRANSACTION.names)


def make_transaction(**changes) -> dict:
    defaults = {
        "trans_date_trans_time": "2024-01-01 12:00:00",
        "cc_num": "4000000000000000002",
        "merchant": "Test Mart",
        "category": "fuel",
        "amt": 50.0,
        "first": "Ada",
        "last": "Sample",
        "gender": "F",
        "street": "1 Test Lane, Flat 2",
        "city": "Testby",
        "state": "ZZ",
        "zip": 12345,
        "lat": 40.0,
        "long": -90.0,
        "city_pop": 1000,
        "job": "Tester",
        "dob": "1980-06-15",
        "trans_num": "t1",
        "unix_time": 1704110400,
        "merch_lat": 40.5,
        "merch_long": -90.5,
        "is_fraud": 0,
    }
    return defaults | changes


def prediction(
    transaction_id: str | None = "t1", model: str | None = "GBT", **changes
) -> dict:
    return (
        make_transaction(transaction_id=transaction_id, model=model, prediction=0)
        | changes
    )


def make_message(
    offset: int,
    payload: dict | str | None,
    second: float | None = None,
    partition: int = 0,
) -> dict:
    """Build a message sent ``second`` seconds after ``START_TIME``; ``second`` defaults to the offset."""
    return {
        "sent_at": START_TIME + timedelta(seconds=offset if second is None else second),
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_csv_line(**changes) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(make_transaction(**changes).values())
    return buffer.getvalue()


def csv_lines(files: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = NUMBERED_TRANSACTION
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def table(spark: SparkSession, schema: StructType | str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars if the schema has a single column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_df(
        spark,
        [dict(zip(schema.names, row if len(schema) > 1 else [row])) for row in rows],
        schema,
    )


def append_parquet_file(
    directory: Path | str,
    rows: Sequence[dict],
    schema: StructType = NUMBERED_TRANSACTION,
) -> str:
    """Write the rows to a new Parquet part file in ``directory`` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, schema),
        Path(directory, f"part-{uuid.uuid4().hex}.parquet"),
    )
    return str(directory)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each standard table as two Parquet part files and return ``data_dir``. Omitted tables are empty."""
    for name, schema in STANDARD_TABLES.items():
        for part_index in (0, 1):
            append_parquet_file(
                data_dir / f"{name}.parquet",
                tables.get(name, [])[part_index::2],
                schema,
            )
    return str(data_dir)


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _make_tree(weight: float, tree_spec) -> dict:
    """Build a decision tree from nested (feature, threshold, left, right) tuples with numeric leaves."""
    nodes = []

    def add_node(subtree) -> int:
        node = {
            "input_no": -1,
            "threshold": 0.0,
            "left_no": -1,
            "right_no": -1,
            "leaf_value": 0.0,
        }
        nodes.append(node)
        node_index = len(nodes) - 1
        if isinstance(subtree, tuple):
            feature, threshold, left, right = subtree
            node.update(
                input_no=FEATURES.index(feature),
                threshold=threshold,
                left_no=add_node(left),
                right_no=add_node(right),
            )
        else:
            node["leaf_value"] = subtree
        return node_index

    add_node(tree_spec)
    return {"tree_weight": weight, "nodes": nodes}


def _make_model(
    name: str,
    intercept: float = 0.0,
    coefficients: Sequence[float] = (),
    trees: Sequence[dict] = (),
) -> dict:
    return {
        "model": name,
        "input_cols": list(FEATURES),
        "intercept": intercept,
        "coefficients": list(coefficients),
        "trees": list(trees),
        "category_means": [
            {"category": "fuel", "mean_amt": 50.0},
            {"category": "free", "mean_amt": 0.0},
        ],
        "overall_mean": 100.0,
    }


# GBT predicts fraud if and only if the amount exceeds 500. RF scores exactly 0.5 when its trees output 1 and 0.
MODELS = [
    _make_model(
        "GBT",
        0.125,
        trees=[
            _make_tree(1.0, ("amt", 500.0, -1.0, 1.0)),
            _make_tree(0.25, ("hour", 3.0, 1.0, ("distance", 60.0, -1.0, 0.5))),
            _make_tree(0.25, -0.5),
        ],
    ),
    _make_model(
        "RF",
        trees=[
            _make_tree(0.5, ("amt", 100.0, 0.0, 1.0)),
            _make_tree(0.5, ("amt_vs_category_avg", 2.0, ("lat", 40.0, 0.0, 0.5), 1.0)),
        ],
    ),
    _make_model(
        "LR",
        -2.0,
        [
            0.004,
            0.01,
            0.0,
            -1e-7,
            1e-11,
            0.0,
            0.001,
            -1e-11,
            -0.01,
            0.02,
            0.01,
            0.005,
            0.002,
            0.1,
        ],
    ),
]

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "fuel ",
    "FUEL",
    "Café",
    "CAFÉ",
    "Café",
    "～",
    "🛒",
    'a "b", c',
    "a\nb",
    "x" * 5000,
]
_EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, 95.0, -181.0]
_EDGE_CASE_VALUES = {
    "trans_date_trans_time": [
        None,
        "",
        "unknown",
        "2024-02-30 10:00:00",
        "2024-12-01 24:00:00",
        "2024-12-01 23:59:60",
        "2024-12-01T10:00:00",
        "2024-12-1 10:00:00",
        "2024-12-01 10:00:00 ",
        "2024-12-01 10:00:00\n",
        "2024-12-01 10:00:00.5",
        "2024-12-01",
        "0000-01-01 00:00:00",
        "2025-03-09 02:30:00",
        "2025-11-02 01:30:00",
    ],
    "dob": [
        None,
        "",
        "1990-02-29",
        "1990-1-1",
        "1990-01-01 ",
        "1990-01-01 00:00:00",
        "2030-01-01",
        "1500-02-28",
    ],
    "amt": [
        None,
        NAN,
        INF,
        0.0,
        -12.5,
        100.0,
        100.01,
        500.0,
        1000.0,
        1000.01,
        2000.0,
        1234567.89,
    ],
    "trans_num": [None, "", " ", "T1", "t1 "],
    "category": [*_EDGE_CASE_TEXTS, "free"],
    "is_fraud": [None, 2, -1],
    "zip": [None, 0, -(2**31)],
    "city_pop": [None, 2**31 - 1],
    "unix_time": [None, -1],
    **dict.fromkeys(
        ["cc_num", "merchant", "gender", "city", "state", "job", "first"],
        _EDGE_CASE_TEXTS,
    ),
    **dict.fromkeys(["lat", "long", "merch_lat", "merch_long"], _EDGE_CASE_NUMBERS),
}

_VALID_MESSAGE_JSON = json.dumps(make_transaction(trans_num="whole"))
EDGE_CASE_MESSAGES = [
    *(
        None,
        "",
        "  ",
        "null",
        "42",
        '"text"',
        "[]",
        f"[{_VALID_MESSAGE_JSON}]",
        "{}",
        _VALID_MESSAGE_JSON[:-1],
        _VALID_MESSAGE_JSON[:70],
    ),
    *(
        f" {_VALID_MESSAGE_JSON}\n",
        f"{_VALID_MESSAGE_JSON} x",
        f"{_VALID_MESSAGE_JSON}}}",
        _VALID_MESSAGE_JSON * 2,
        _VALID_MESSAGE_JSON.replace('"', "'"),
    ),
    *(
        f"{_VALID_MESSAGE_JSON},",
        f"{_VALID_MESSAGE_JSON},7",
        f"7,{_VALID_MESSAGE_JSON}",
        f"{_VALID_MESSAGE_JSON},null",
        f"{_VALID_MESSAGE_JSON}]",
        f"7,[{_VALID_MESSAGE_JSON}]",
    ),
    {"amt": "pending"},
    make_transaction(
        trans_num="mistyped",
        amt="12.50",
        zip=3.0,
        city_pop=2**31,
        unix_time="7",
        lat=True,
        is_fraud=[1],
    ),
    make_transaction(trans_num="quoted", amt="NaN", lat="Infinity", long="-Infinity"),
    make_transaction(
        trans_num=123, cc_num=9999999999999999999, merchant={"name": "x"}, job=False
    ),
    {
        "terminal": {"amt": 0, "trans_num": "inner"},
        "AMT": 9,
        **make_transaction(trans_num="extra"),
        "complete": False,
    },
    {key.upper(): value for key, value in make_transaction().items()},
]

EDGE_CASE_CSV_FILES = {
    "only_header.csv": [CSV_HEADER],
    "plain.csv": [
        CSV_HEADER,
        make_csv_line(),
        make_csv_line(),
        "",
        " \t",
        make_csv_line(
            merchant='Say "when", Ltd',
            job=" kept, with blanks ",
            street="back\\slash",
            city="支店",
        ),
        " " + make_csv_line(street="Padded Row").replace(",", " ,\t") + " ",
        make_csv_line(street="QUOTED").replace("QUOTED", '  "1, Row"  '),
        make_csv_line(street="QUOTED", amt="", dob="").replace("QUOTED", '""'),
        make_csv_line(amt="+.5E2", lat="7.", zip="+007", unix_time=2**63 - 1),
        "," * 21,
    ],
    "indexed.csv": [
        f",{CSV_HEADER}",
        f"no number,{make_csv_line()}",
        make_csv_line(),
        f"1,{make_csv_line()},",
        f'2,{make_csv_line(street="x", job="OPEN")}'.replace("OPEN", '"never closed'),
        *(
            f"3,{make_csv_line(amt=text)}"
            for text in ("NaN", "Infinity", "1d", "0x10", "$5", "1e", ".", "1 2")
        ),
        *(f"4,{make_csv_line(zip=text)}" for text in ("3.0", 2**31, "٣")),
        f"5,{make_csv_line(city_pop=2**31, unix_time=2**63)}",
        f"6,{make_csv_line(dob='2023-02-29')}",
        f"7,{make_csv_line(trans_date_trans_time='2024-01-01')}",
        f",{CSV_HEADER}",
    ],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small versions of all standard tables, far dirtier than real data and skewed on one merchant and one ID."""
    rng = random.Random(seed)

    def make_row(index: int) -> dict:
        timestamp = datetime(2024, 12, 30) + timedelta(minutes=30 * rng.randrange(400))
        base_row = make_transaction(
            trans_date_trans_time=str(timestamp),
            trans_num="hot" if index % 3 == 0 else f"t{rng.randrange(150)}",
            cc_num=str(4000 + rng.randrange(6)),
            merchant="Web-Mart" if index % 3 == 1 else f"Shop {rng.randrange(8)}",
            category=rng.choice(["fuel", "trips", "toys"]),
            amt=round(rng.lognormvariate(5, 1.5), 2),
            lat=round(rng.uniform(39, 41), 2),
            dob=f"{rng.randrange(1955, 2005)}-12-31",
            is_fraud=int(rng.random() < 0.3),
        )
        return base_row | {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.15
        }

    def make_numbered_rows(size: int) -> list[dict]:
        rows = [make_row(index) for index in range(size)]
        names = [("a", None), (None, "a"), ("", "a"), ("a", "")]
        amounts = (None, NAN, 0.0, -0.0)
        near_duplicates = [
            make_transaction(amt=amt, first=first, last=last)
            for amt in amounts
            for first, last in names
        ]
        return [
            row | {"row_no": index}
            for index, row in enumerate([*rows, *rows[:20], *near_duplicates, {}])
        ]

    def make_prediction_row(index: int, models: Sequence[str | None]) -> dict:
        row = make_row(index)
        predicted_label = rng.choice([0, 0, 1, 1, 1, None, 2])
        return row | {
            "transaction_id": row["trans_num"],
            "model": rng.choice(models),
            "prediction": predicted_label,
        }

    predictions = (
        make_prediction_row(index, ["GBT", "RF", "LR", "gbt", ""])
        for index in range(500)
    )
    predictions_by_key = {
        (row["transaction_id"], row["model"]): row for row in predictions
    }
    write_models = ["GBT", "GBT", "RF", "RF ", "", None]
    writes = [
        make_prediction_row(index, write_models) | {"write_seq": index - 9}
        for index in range(300)
    ]
    payloads = [*(make_row(index) for index in range(300)), *EDGE_CASE_MESSAGES]
    alerts = [
        make_prediction_row(index, ["GBT"])
        | {
            "alert_id": str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            "alert_type": rng.choice(["HIGH_VALUE_FRAUD", "SUSPECTED_FRAUD", "", None]),
            "risk_score": rng.choice([0.8, 0.9, 1.0, NAN, None]),
            "status": rng.choice(["NEW", None]),
        }
        for index in range(200)
    ]
    scores = [
        0.0,
        -0.0,
        0.07,
        0.29,
        0.5,
        0.57,
        1.0,
        1 - 1e-16,
        5e-324,
        -3.0,
        7.0,
        INF,
        -INF,
        NAN,
        None,
    ]
    holdout = [
        {
            "model": rng.choice(["GBT", "gbt", ""]),
            "is_fraud": rng.choice([0, 0, 1, None, 2]),
            "prediction": rng.choice([0.0, 1.0, 0.5, NAN]),
            "probability": rng.choice(
                [
                    [0.0, rng.choice(scores)],
                    [0.0, rng.random()],
                    [0.0, rng.random()],
                    [0.3],
                    [],
                ]
            ),
        }
        for _ in range(900)
    ]
    return {
        "txn_train": make_numbered_rows(600),
        "txn_test": make_numbered_rows(300),
        "txn_csv_lines": csv_lines(EDGE_CASE_CSV_FILES),
        "txn_messages": [
            make_message(index // 3, payload, rng.randrange(30) * 900.5, index % 3)
            for index, payload in enumerate(payloads)
        ],
        "stored_predictions": [
            row
            for row in predictions_by_key.values()
            if row["transaction_id"] is not None
        ],
        "prediction_writes": rng.sample(writes, len(writes)) + writes[::7],
        "stored_alerts": alerts,
        "holdout_scores": [
            *holdout,
            {
                "model": "one class",
                "is_fraud": 0,
                "prediction": 0.0,
                "probability": [0.9, 0.1],
            },
        ],
        "saved_models": MODELS,
    }


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build the edge-case train and test tables, relabelled with a learnable rule: amounts above $300 are fraud."""

    def relabel(row: dict) -> dict:
        is_fraud = int(300 < (row.get("amt") or 0) < INF)
        return row | {"is_fraud": is_fraud} if row.get("is_fraud") in (0, 1) else row

    tables = make_edge_case_tables()
    return {name: list(map(relabel, tables[name])) for name in HISTORY_TABLES}
