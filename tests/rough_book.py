"""Generate a copy of a loan book with nulls, duplicate rows, a skewed customer key and extreme values.

All data quality issues are synthetic and injected deliberately for testing.
"""

import math
import random
from pathlib import Path

from creditloom.schemas import (
    CLICKSTREAM,
    DOUBLE,
    INT,
    LEDGER,
    RAW_SCHEMAS,
    SOURCES,
    TEXT,
)
from tests.support import read_table, write_table

_NULLABLE_COLUMNS = {
    **{name: set(RAW_SCHEMAS[name].names) - {"received_at"} for name in SOURCES},
    "score_log": {"customer_id", "score"},
    "model_columns": {"category"},
    "model_trees": {"column_id", "threshold", "leaf_value"},
}
_TABLES_WITH_DUPLICATES = (*SOURCES, "score_log")
_EDGE_CASE_VALUES = {
    TEXT: [
        "",
        " ",
        '"',
        'a,"b"\r\nc\\',
        "1e999",
        "-.5",
        "5.",
        "٣",
        "\t7",
        "7\n",
        "0x10",
        "3d",
        "99999999999 Years",
    ],
    DOUBLE: [math.nan, math.inf, -math.inf, 0.0, -1.5],
    INT: [-1, 0, 2**31 - 1],
}
_FEED_LINES = [
    '"a""b",,"",x\\,"y,z",2024-02-29',
    "a,b,c,d,e,2023-02-29",
    'a,"b" ,c,d,e,2023-01-01',
    ",,,,,",
]


def write_dirty_book(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for name, schema in RAW_SCHEMAS.items():
        rows = read_table(source_dir, name)
        if name in _TABLES_WITH_DUPLICATES:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        if name == CLICKSTREAM:
            hot_customer_id = next(
                row["customer_id"]
                for row in read_table(source_dir, LEDGER)
                if row["installment_num"] == 6
            )
            rows += [
                row | {"customer_id": hot_customer_id}
                for row in rng.sample(rows, len(rows) // 2)
            ]
        if name == "attribute_feed":
            rows += [
                dict(line_id=-n, file_name="extra.csv", line_text=line)
                for n, line in enumerate(_FEED_LINES, 1)
            ]
        if name == "model_trees":
            rows = [row for row in rows if rng.random() > 0.01]

        for field in (
            field for field in schema if field.name in _NULLABLE_COLUMNS.get(name, ())
        ):
            edge_values = (
                _EDGE_CASE_VALUES.get(field.dataType)
                if name in _TABLES_WITH_DUPLICATES
                else None
            )
            for row in rows:
                if rng.random() < 0.02:
                    row[field.name] = None
                elif edge_values and rng.random() < 0.02:
                    row[field.name] = rng.choice(edge_values)
        rng.shuffle(rows)
        write_table(target_dir, name, rows)
