"""Small tables with common data quality issues. All keys, amounts and malformed lines are synthetic.

The data is skewed: one card and one merchant each account for a third of the rows. Times, amounts and scores
have many ties, every nullable column has nulls, and string keys differ only in case, whitespace, quoting or
Unicode normalization form.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardrisk.functions.metrics import DECISION_THRESHOLD
from cardrisk.schema import LABELLED_TYPES, TABLE_TYPES, TRANSACTION_TYPES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "k1",
    "K1",
    "k1 ",
    " k1",
    "nan",
    "null",
    'a,"b"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#",
    "é",
    "é",
    "～",
    "\U0001f4b3",
]

_EDGE_CASE_TIMES = [None, -1, 60, 6000, 126000, 240000, 1234567, -(2**31), 2**31 - 1]
_EDGE_CASE_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -35.5,
    2.5e6,
]
_EDGE_CASE_SCORES = [None, float("nan"), -0.1, 1.5, 0.0, 1.0, DECISION_THRESHOLD]
_EDGE_CASE_NUMBERS = [
    "5.",
    ".5",
    "+5",
    " 5",
    "1e3",
    "NaN",
    "٥",
    "2147483648",
    "-2147483648.9",
    "00000000000007",
    "-0.5",
    "5\n",
]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_TYPES[table_name].items()
            }
        ),
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all six tables to a directory as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    keys = EDGE_CASE_TEXTS + [f"t{i}" for i in range(size)]
    history = [
        _make_transaction(rng, key)
        | {
            "label": rng.choice([0, 0, 0, 0, 0, 0, 1, None, 2]),
            "batch": rng.choice([-1, 0, 0, 1, 2, 3, 3, 7]),
            "seq": seq,
        }
        for key, seq in zip(keys, rng.sample(range(-size, 5 * size), len(keys)))
    ]
    resent_rows = [
        {name: row[name] for name in TRANSACTION_TYPES}
        for row in rng.sample(history, 40)
    ]
    for row in resent_rows[:20]:
        row[rng.choice(["conam", "mcc", "mchno"])] = None
    feed = resent_rows + [_make_transaction(rng, f"f{i}") for i in range(size // 2)]
    for row in feed:
        row["sent_second"] = (row["locdt"] or 0) * 86400 + rng.choice(
            [0, 3600, 3601, 46800, 46801, 200000]
        )

    all_keys = keys + [row["txkey"] for row in feed[40:]] + ["unknown"]
    scores = [
        {
            "txkey": key,
            "label": rng.choice([0, 0, 0, 1, None, None, 3]),
            "score": _maybe_edge_case(
                rng, round(rng.random() ** 2, 2), _EDGE_CASE_SCORES
            ),
        }
        for key in all_keys
        if rng.random() < 0.9
    ]
    reports = [
        {
            "report_id": report_id,
            "txkey": "f1" if rng.random() < 1 / 3 else rng.choice([*all_keys, None]),
            "label": rng.choice([0, 1, 1, None, 2]),
            "report_day": rng.randrange(15, 75),
        }
        for report_id in rng.sample(range(5 * size), 2 * size)
    ]
    template = [
        {"txkey": rng.choice([*keys[:200], None, "unknown"]), "seq": seq}
        for seq in rng.sample(range(-50, 5000), 400)
    ]
    return {
        "card_txns": history,
        "key_template": template,
        "legacy_scores": _with_duplicates(rng, scores),
        "txn_feed": _with_duplicates(rng, feed),
        "label_reports": _with_duplicates(rng, reports),
        "csv_lines": _make_csv_lines(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_transaction(rng: random.Random, key: str) -> dict:
    card = 0 if rng.random() < 1 / 3 else int(120 * rng.random() ** 2)
    cardholder = 0 if card < 6 else card // 2 + (rng.random() < 0.05)
    merchant = 0 if rng.random() < 1 / 3 else rng.randrange(150)
    hhmmss = (
        rng.choice([0, 12, 12, 13, 23]) * 10000
        + rng.choice([0, 0, 5, 10, 19, 59]) * 100
        + rng.choice([0, 0, 59])
    )
    day, hhmmss = _maybe_edge_case(
        rng, (rng.randrange(24, 38), hhmmss), [(30, 120000)], 0.25
    )
    int_fields = {
        name: _maybe_edge_case(rng, rng.choice([0, 0, 0, 1, 2, -3]), [None])
        for name, dtype in TRANSACTION_TYPES.items()
        if dtype == "int"
    }
    return int_fields | {
        "txkey": key,
        "locdt": _maybe_edge_case(rng, day, [None, -2, 0, 400], 0.06),
        "loctm": _maybe_edge_case(rng, hhmmss, _EDGE_CASE_TIMES),
        "chid": _maybe_edge_case(
            rng, f"k{cardholder}", [None, None, *EDGE_CASE_TEXTS], 0.04
        ),
        "cano": _maybe_edge_case(
            rng, _maybe_edge_case(rng, f"k{card}", EDGE_CASE_TEXTS, 0.03), [None]
        ),
        "conam": _maybe_edge_case(
            rng, rng.choice([10.0, rng.randrange(4000) / 4]), _EDGE_CASE_AMOUNTS
        ),
        "mchno": _maybe_edge_case(
            rng, f"k{merchant}", [None, None, None, *EDGE_CASE_TEXTS]
        ),
        "acqic": _maybe_edge_case(rng, f"a{merchant % 5}", [None]),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
    )
    return rng.sample(all_rows, len(all_rows))


def _make_csv_lines(rng: random.Random) -> list[dict]:
    columns = list(LABELLED_TYPES)
    headers = {
        1: columns,
        2: rng.sample(columns, len(columns)),
        3: [*columns[:-1], "memo", "branch"],
        5: ["loctm", "txkey", "conam", "cano", "conam", "Label", ""],
        8: columns[1:],
        9: columns,
        10: columns,
        11: columns,
    }
    records = []
    for file_id, header in headers.items():
        quoting = csv.QUOTE_ALL if file_id == 2 else csv.QUOTE_MINIMAL
        lines = [_format_csv_line(header, quoting)]
        for _ in range(200 if file_id < 4 else 20):
            key = (
                "sent again"
                if rng.random() < 1 / 3
                else _maybe_edge_case(
                    rng, f"c{rng.randrange(900)}", [None, *EDGE_CASE_TEXTS]
                )
            )
            row = _make_transaction(rng, key) | {
                "label": rng.choice([0, "1.0", None]),
                "branch": "north",
            }
            row["memo"] = rng.choice([None, "plain", 'said "hi", left ' * 2000])
            row[rng.choice(["mcc", "conam", "iterm"])] = _maybe_edge_case(
                rng, "7.0", _EDGE_CASE_NUMBERS
            )
            line = _format_csv_line([row.get(name) for name in header], quoting)
            lines.append(
                _maybe_edge_case(
                    rng,
                    line,
                    [
                        None,
                        "",
                        " ",
                        line + ",",
                        line.partition(",")[2],
                        f'"{line}',
                        f'{line}x"',
                        lines[0],
                    ],
                )
            )
        lines[0] = {9: None, 10: '"' + lines[0]}.get(file_id, lines[0])
        first_line_no = 2 if file_id == 11 else 1
        records += [
            {"file_id": file_id, "line_no": i, "line_text": line}
            for i, line in enumerate(lines, first_line_no)
        ]
    return rng.sample(records, len(records))


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
