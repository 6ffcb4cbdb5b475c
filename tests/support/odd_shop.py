"""Generate a small synthetic e-commerce dataset with frequent edge cases and data quality issues.

Values come from low-cardinality domains, so ties, duplicates and conflicts are common. Keys are skewed:
one value of each key accounts for about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from paytally.functions.typed_text import NULL_VALUES
from paytally.sources.schemas import SOURCES

TEXTS = [
    "",
    " ",
    "NA",
    "null",
    "ótimo",
    "o\u0301timo",
    "ÓTIMO",
    "péssimo 😠",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b",
    ",",
    "line\nbreak",
    "line\r\nbreak",
    "\n",
    "return\r",
    "back\\slash\\",
    '\\"',
    "# no comment",
    "\ufeffmark",
    "nul\x00",
    'very "long", ' * 3000,
]
FIELD_TEXTS = {
    "string": [*TEXTS, "a", "b", "c"],
    "bigint": [
        "1",
        "5",
        "01037",
        "+4",
        "-2",
        "3.0",
        "3.",
        "1e2",
        "150e-1",
        "0.0e999",
        "2.5",
        "15e-1",
        "3x",
        " 3",
        "3\n",
        "٣",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.0",
        "1.00000000000000000000000000001",
    ],
    "double": [
        "10",
        "19.99",
        ".5",
        "-7.",
        "1E3",
        "1e-999",
        "1e999",
        "inf",
        "Infinity",
        "1,2 kg",
        "1d",
        "0x10",
        ".",
        "-",
        "5 ",
    ],
    "timestamp_ntz": [
        "2023-03-12 02:30:00",
        "2023-11-05 01:30:00",
        "2024-02-29",
        "1500-01-01",
        "2023-02-30 10:15:00",
        "2023-1-5",
        "2023-01-05T10:00:00",
        "2023-01-05 24:00:00",
        "2023-01-05 23:59:60",
        "2023-01-05 10:00:00.5",
        "2023",
        "0000-01-01",
    ],
}

# In New York, the first timestamp falls in the DST gap and the third in the DST overlap.
TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 10, 0, 250_000),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2023, 10, 1),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2022, 1, 2),
]


def _make_skewed_ids(prefix, count):
    return [f"{prefix}0"] * (count // 2) + [f"{prefix}{i}" for i in range(count)]


DOMAINS = {
    "order_id": _make_skewed_ids("o", 150) + ["O1", " o2", "O3 ", "", "é", "𝒪", "Ｏ"],
    "customer_id": _make_skewed_ids("c", 60),
    "customer_unique_id": _make_skewed_ids("u", 12),
    "product_id": _make_skewed_ids("p", 40),
    "seller_id": _make_skewed_ids("s", 25) + ["u1"],
    "review_id": _make_skewed_ids("r", 150),
    "order_status": [
        "delivered",
        "delivered",
        "shipped",
        "canceled",
        "Delivered",
        "canceled ",
    ],
    "payment_type": ["credit_card"] * 6
    + ["boleto", "boleto", "voucher", "Voucher", "credit_card ", ""],
    "payment_sequential": [1, 1, 1, 2, 2, 3, 5, 0, -1, 2**62, *range(7, 30, 2)],
    "order_item_id": [1, 1, 1, 2, 2, *range(20)],
    "payment_installments": [0, 1, 1, 2, 3, 7, 60, 61, -1],
    "price": [100.0, 100.0, 100.0, 90.0, 10.0, 0.1, 0.0, -110.0],
    "freight_value": [10.0, 10.0, 0.0, -0.0, 0.2],
    "payment_value": [
        110.0,
        110.0,
        100.0,
        100.0,
        100.01,
        99.99,
        99.98,
        105.0,
        90.0,
        55.0,
        0.3,
        0.0,
        -10.0,
    ],
    "review_score": [0, 1, 2, 3, 4, 5, 6],
    "product_category_name": ["velas", "redes", "Velas", "redes ", "sinos", "unknown"],
    "product_category_name_english": ["candles", "hammocks", "bells"],
    "zip_code_prefix": [1, 2],
    "city": ["são ulvança", "SÃO ULVANÇA", " são ulvança ", "sa\u0303o ulvança"],
    "state": ["XA", "XA", "xa ", "XB"],
    "change_kind": ["upsert", "upsert", "delete", "Delete"],
}
ROW_COUNTS = {
    "orders": 220,
    "customers": 160,
    "order_items": 260,
    "order_payments": 300,
    "order_reviews": 120,
    "products": 70,
    "sellers": 30,
    "category_translation": 5,
}


def _generate_row(rng, schema, required=()):
    def generate_value(name, data_type):
        if name not in required and rng.random() < 0.08:
            return None
        default_domain = (
            TIMESTAMPS
            if data_type == "timestamp_ntz"
            else [0.0, 1.0, 30.0, 900.0] if data_type == "double" else TEXTS
        )
        return rng.choice(
            DOMAINS.get(name) or DOMAINS.get(name.partition("_")[2]) or default_domain
        )

    return {name: generate_value(name, data_type) for name, data_type in schema.items()}


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _log(rng, schema, num_events):
    minute_offsets = [
        0,
        0,
        29,
        30,
        60,
        61,
        91,
        125,
        168 * 60,
        168 * 60 + 1,
        168 * 60 + 30,
    ]
    delays = [timedelta(hours=hours) for hours in (-1, 0, 24, 24.001, 240)]
    events = []
    for update_id in rng.sample(range(num_events), num_events):
        changed_at = datetime(2023, 3, 12, 1, 15) + timedelta(
            minutes=rng.choice(minute_offsets)
        )
        metadata = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + rng.choice(delays),
        }
        events.append(
            metadata
            | _generate_row(
                rng, schema, required=("order_id", "payment_sequential", "change_kind")
            )
        )
    return _with_duplicates(rng, events)


def _generate_csv_text(rng, schema):
    def format_field(text):
        must_quote = any(char in text for char in '",\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    def generate_field(domain):
        return format_field(
            rng.choice(
                NULL_VALUES if len(domain) > 2 and rng.random() < 0.1 else domain
            )
        )

    domains = {
        name: FIELD_TEXTS[data_type]
        for name, data_type in schema.items()
        if rng.random() < 0.9
    }
    domains |= {"batch": ["7", "-8"], "rate (%)": ["1", "2.5"]} | rng.choice(
        [{}, {'odd, "name".x': ["1", "2"]}]
    )
    header = rng.sample(list(domains), len(domains))
    records = [
        [generate_field(domains[name]) for name in header]
        for _ in range(rng.choice([0, 1, 25]))
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    body = line_ending.join(
        ",".join(record) for record in [map(format_field, header), *records]
    )
    return rng.choice(["", "\ufeff"]) + body + rng.choice(["", line_ending])


def generate_edge_case_tables(seed):
    """Generate rows for every source and feed, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        name: _with_duplicates(
            rng, [_generate_row(rng, SOURCES[name]) for _ in range(row_count)]
        )
        for name, row_count in ROW_COUNTS.items()
    }
    tables["order_updates"] = _log(rng, SOURCES["orders"], 120)
    tables["payment_updates"] = _log(
        rng, {"change_kind": "string"} | SOURCES["order_payments"], 300
    )
    source_names = [*SOURCES, "geolocation", "export_notes", "Orders"] * 4
    tables["csv_files"] = [
        {
            "file_id": file_id,
            "source_name": name,
            "delivered_at": TIMESTAMPS[0],
            "csv_text": _generate_csv_text(rng, SOURCES.get(name, {})),
        }
        for file_id, name in enumerate(rng.sample(source_names, len(source_names)))
    ]
    return tables
