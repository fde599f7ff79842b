"""Generators for small test tables. All claims, amounts and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimcast.schema import CATEGORICALS, MEASURES

# Strings that differ only in case, whitespace or Unicode form, or that SQL and CSV might misparse.
EDGE_CASE_LEVELS = [
    *("a", " A", "A ", "", "NA", "null", "x,y", "it's", "back\\slash", "${user.name}"),
    *("Ä", "Ä", "Ａ", "\U0001f697"),
]

CLAIM_FIELDS = [(name, pa.string()) for name in CATEGORICALS] + [
    (name, pa.float64()) for name in MEASURES
]
_ID = ("id", pa.int64())
_LOSS = ("loss", pa.float64())
_TIME = pa.timestamp("us")
_START = datetime(2024, 2, 20)
HOT_ID = 77


def table(rows: list[dict], fields: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_data_dir(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def nullify_column(arrow_table: pa.Table, column: str) -> pa.Table:
    """Return the table with ``column`` set to null, or unchanged if the column is absent."""
    if column not in arrow_table.column_names:
        return arrow_table
    i = arrow_table.column_names.index(column)
    return arrow_table.set_column(
        i, column, pa.nulls(len(arrow_table), arrow_table.schema.field(i).type)
    )


def make_claim(
    rng: random.Random, claim_id: int | None, missing_rate: float = 0.1
) -> dict:
    """Generate a claim whose loss depends on cont1, cat1, cat71 and an interaction term."""
    row = {"id": claim_id}
    for column_no, name in enumerate(CATEGORICALS, start=1):
        row[name] = rng.choice("AAAB" if column_no <= 70 else "AABBCDE")
    row["cat5"], row["cat6"] = "A", row["cat7"]
    row["cat100"] = f"L{rng.randrange(27)}"
    row["cat116"] = "H" if rng.random() < 0.4 else f"S{rng.randrange(5000)}"
    if rng.random() < 0.15:
        row["cat90"] = rng.choice(EDGE_CASE_LEVELS)
    if rng.random() < 0.05:
        row["cat113"] = f"note {rng.randrange(99)}, " * 400
    row.update({name: round(rng.random(), 6) for name in MEASURES})
    row["cont2"], row["cont3"] = rng.choice([0.0, -0.0, 0.3, 0.5, 1.5, -1.0]), 0.1
    signal = (
        4000 * row["cont1"] + 900 * (row["cat1"] == "B") + 700 * (row["cat71"] in "BD")
    )
    interaction = 1500 * (row["cat2"] == "B" and row["cont1"] > 0.5)
    row["loss"] = round(signal + interaction + rng.expovariate(1 / 300) - 400, 2)
    while rng.random() < missing_rate:
        name = rng.choice([*row, *MEASURES, "loss", "id"] + ["cat116"] * 9)
        is_float = name in (*MEASURES, "loss")
        row[name] = (
            rng.choice([None, math.nan, math.inf, -math.inf]) if is_float else None
        )
    return row


def _with_duplicates(
    rng: random.Random, rows: list[dict], n_duplicates: int
) -> list[dict]:
    rows = rows + rng.choices(rows[:5], k=n_duplicates)
    rng.shuffle(rows)
    return rows


def _claims(rng: random.Random, ids: range) -> list[dict]:
    edge_case_ids = [None, None, -3, -14, 2**40, *[HOT_ID] * (len(ids) // 4)]
    return _with_duplicates(
        rng, [make_claim(rng, claim_id) for claim_id in (*ids, *edge_case_ids)], 25
    )


def _make_feed(rng: random.Random) -> pa.Table:
    rows = []
    for message_id in range(200):
        claim_id = HOT_ID if rng.random() < 0.33 else rng.randrange(1080, 1170)
        reported_at = _START + timedelta(hours=12 * rng.randrange(150))
        hours = rng.choice([-12, 0, 12, 12, 48, 700])
        delay = timedelta(hours=hours, microseconds=rng.randrange(2))
        row = make_claim(rng, claim_id) | {"message_id": message_id, "id": claim_id}
        row |= {"reported_at": reported_at, "received_at": reported_at + delay}
        if rng.random() < 0.05:
            row["reported_at"] = None
        if rng.random() < 0.1:
            row["cat80"] = rng.choice(["", "NEW", "NEWER"])
        rows.append(row)
    fields = [
        ("message_id", pa.int64()),
        _ID,
        ("reported_at", _TIME),
        ("received_at", _TIME),
    ]
    return table(_with_duplicates(rng, rows, 40), fields + CLAIM_FIELDS)


def _make_settlements(rng: random.Random) -> pa.Table:
    rows = []
    for entry_id in range(300):
        settled_at = _START + timedelta(hours=12 * rng.randrange(280))
        rows.append(
            {
                "entry_id": entry_id,
                "id": rng.choice(
                    [HOT_ID, rng.randrange(60), *rng.choices(range(1070, 1180), k=2)]
                ),
                "settled_at": settled_at,
                "received_at": settled_at + timedelta(days=rng.choice([0, 1, 45])),
                "loss": rng.choice(
                    [None, math.nan, 0.0, *[round(rng.uniform(9, 7000), 2)] * 17]
                ),
            }
        )
    fields = [
        ("entry_id", pa.int64()),
        _ID,
        ("settled_at", _TIME),
        ("received_at", _TIME),
        _LOSS,
    ]
    return table(_with_duplicates(rng, rows, 30), fields)


def _make_estimates(rng: random.Random) -> pa.Table:
    rows = []
    for claim_id in [*range(400), *[HOT_ID] * 150]:
        loss = rng.choice(
            [0.0, -50.0, None, math.nan, *[round(rng.expovariate(1 / 2000), 2)] * 30]
        )
        base = loss if loss and math.isfinite(loss) else 500.0
        estimates = {
            "desk": round(base * rng.uniform(0.5, 1.5), -2),
            "Desk": base + rng.gauss(0, 300),
            "flat": 2500.0,
            "étude": rng.choice([None, math.inf, -base, 100.0]),
        }
        base_row = {
            "id": claim_id,
            "cat116": rng.choice(["H", "H", "h", "", None]),
            "loss": loss,
        }
        for name in rng.sample(sorted(estimates), 2):
            rows.append(base_row | {"estimator": name, "estimate": estimates[name]})
    constant_loss_row = {"estimator": "same loss", "cat116": "Z", "loss": 0.1}
    rows += [constant_loss_row | {"id": i, "estimate": float(i)} for i in range(3)]
    rows.append(
        {"id": 1, "estimator": "once", "cat116": "Y", "estimate": 5.0, "loss": 0.0}
    )
    fields = [
        _ID,
        ("estimator", pa.string()),
        ("cat116", pa.string()),
        ("estimate", pa.float64()),
    ]
    return table(_with_duplicates(rng, rows, 200), [*fields, _LOSS])


def csv_line(values: list, quote_all: bool = False) -> str:
    fields = [
        "" if value is None else str(value).replace("nan", "NaN") for value in values
    ]
    return ",".join(
        f'"{field}"' if quote_all or "," in field else field for field in fields
    )


def make_input_files(rng: random.Random) -> dict[str, list[str]]:
    """Generate CSV files covering every type of malformed input the loader must distinguish."""
    schema_columns = ["id", *CATEGORICALS, *MEASURES]
    headers = {
        "train_plain.csv": [*schema_columns, "loss"],
        "train_reordered.csv": ["loss", *reversed(schema_columns), "remark"],
        "train_no_loss.csv": schema_columns,
        "train_wrong_case.csv": [
            *schema_columns[:2],
            "Cat2",
            *schema_columns[3:],
            "loss",
        ],
        "test_plain + more [1].csv": schema_columns,
        "test_quoted.csv": schema_columns,
        "test_with_loss.csv": [*schema_columns, "loss", "remark", "remark"],
        "test_repeated.csv": [*schema_columns, "cont1"],
    }
    edge_cases = [
        "n/a",
        "nan",
        " 1",
        "1d",
        "0x1",
        "1e999",
        "-.5E-1",
        "+7.",
        "2147483648",
        "9" * 19,
        '""',
    ]
    files = {"test_header_only.csv": [csv_line(schema_columns)]}
    for file_name, header in headers.items():
        quote_all = "quoted" in file_name
        lines = [csv_line(header, quote_all)]
        for claim_id in range(120 if "plain" in file_name else 25):
            row = make_claim(rng, claim_id) | {"remark": "ok"}
            if rng.random() < 0.3 and not quote_all:
                row[rng.choice(["id", "cont4", "cont14", "loss"])] = rng.choice(
                    edge_cases
                )
            lines.append(csv_line([row.get(name, "B") for name in header], quote_all))
        files[file_name] = [
            *lines,
            "",
            lines[0],
            lines[3],
            lines[4] + ",spare",
            "5,A,B",
            " ",
        ]
    return files


def write_input_files(files: dict[str, list[str]], output_dir: Path) -> None:
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )


def _make_file_lines(rng: random.Random) -> pa.Table:
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in make_input_files(rng).items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows.append({"file_name": "test_headless.csv", "line_no": 2, "line_text": "1,A"})
    rng.shuffle(rows)
    fields = [
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
    ]
    return table(rows, fields)


def _make_linear_weights(rng: random.Random) -> pa.Table:
    keys = [(name, "") for name in ("intercept", *MEASURES)]
    keys += [(name, level) for name in CATEGORICALS[:99] for level in "ABCDE"]
    keys += [("cat90", level) for level in EDGE_CASE_LEVELS[3:]]
    rows = [
        {"feature": f, "level_code": c, "weight": rng.uniform(-90, 140)}
        for f, c in keys
    ]
    return pa.Table.from_pylist(rows)


def _tree(rng: random.Random, depth: int, node_no: int = 1) -> list[dict]:
    node = {
        "node_no": node_no,
        "kind": "leaf",
        "feature": "",
        "threshold": 0.0,
        "left_levels": [],
    }
    node["node_value"] = rng.uniform(0, 5000)
    if not depth or (node_no > 1 and rng.random() < 0.2):
        return [node]
    if rng.random() < 0.5:
        threshold = rng.choice([0.0, 0.3, 0.5, rng.random()])
        node |= {
            "kind": "cont",
            "feature": rng.choice(MEASURES[:4]),
            "threshold": threshold,
        }
    else:
        levels = rng.sample("ABCH", 2) + rng.sample(EDGE_CASE_LEVELS, rng.randrange(8))
        feature = rng.choice(["cat1", "cat71", "cat90", "cat116"])
        node |= {
            "kind": "cat",
            "feature": feature,
            "left_levels": levels * (node_no != 7),
        }
    return [
        node,
        *_tree(rng, depth - 1, 2 * node_no),
        *_tree(rng, depth - 1, 2 * node_no + 1),
    ]


def _make_tree_nodes(rng: random.Random) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"model_name": name, "tree_no": tree_no, **node, "tree_weight": weight}
            for name, weights in (
                ("forest", [0.25] * 4),
                ("boosted", [1.0, 0.1, 0.1, 0.1]),
            )
            for tree_no, weight in enumerate(weights, start=1)
            for node in _tree(rng, depth=0 if tree_no == 3 else 6)
        ]
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(5)
    return {
        "claims_train": table(_claims(rng, range(420)), [_ID, *CLAIM_FIELDS, _LOSS]),
        "claims_test": table(_claims(rng, range(1000, 1100)), [_ID, *CLAIM_FIELDS]),
        "claim_feed": _make_feed(rng),
        "claim_settlements": _make_settlements(rng),
        "loss_estimates": _make_estimates(rng),
        "claim_file_lines": _make_file_lines(rng),
        "saved_linear_weights": _make_linear_weights(rng),
        "saved_tree_nodes": _make_tree_nodes(rng),
    }


NARROW_COLUMNS = "id cat1 cat2 cat5 cat71 cat90 cat116 cont1 cont2 loss".split()


def make_narrow_claims(n_rows: int, seed: int = 1) -> pa.Table:
    """Generate labelled claims with only a few columns so that tree models fit quickly."""
    rng = random.Random(seed)
    rows = [make_claim(rng, seed * 100_000 + i) for i in range(n_rows)]
    return table(rows + rows[:3], [_ID, *CLAIM_FIELDS, _LOSS]).select(NARROW_COLUMNS)
