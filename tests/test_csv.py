"""Tests for CSV parsing, type inference and landing. Malformed records and invalid values are synthetic."""

import csv
import gzip
import io
import re
from collections import defaultdict

import pytest

from paytally.models.staging import STAGING_COLUMN_NAMES
from paytally.plans.landing import ingest_orders_csv, ingest_reviews_csv, land_sources
from paytally.queries import QUERIES
from paytally.sources import csv_folder
from paytally.sources.csv_folder import read_csv_folder, read_deliveries
from paytally.sources.csv_schema import csv_type_violations, infer_csv_schema
from paytally.sources.landed import find_source, read_landed_sources, read_source
from paytally.sources.schemas import KNOWN_SOURCES, SOURCES
from tests.support import plain_csv
from tests.support.odd_shop import FIELD_TEXTS, TEXTS
from tests.support.tables import assert_rows, read_rows, collect_tuples


def parse_sources(root):
    """Return the file headers and all records for each known source."""
    sources = defaultdict(lambda: ([], []))
    for file in sorted(read_rows(root, "csv_files"), key=lambda file: file["file_id"]):
        if file["source_name"] in KNOWN_SOURCES:
            header, records = plain_csv.read(file["csv_text"])
            sources[file["source_name"]][0].append(header)
            sources[file["source_name"]][1].extend(records)
    return sources


def distinct_column_names(headers):
    return list(dict.fromkeys(name for header in headers for name in header))


def write_raw_folder(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def cut_above(monkeypatch):
    """Return a function that overrides the large-file threshold and chunk size."""

    def set_limits(threshold_bytes, lines_per_chunk=2000):
        monkeypatch.setattr(csv_folder, "WHOLE_FILE_BYTES", threshold_bytes)
        monkeypatch.setattr(csv_folder, "LINES_PER_PIECE", lines_per_chunk)

    return set_limits


@pytest.mark.parametrize(
    ("query", "source"),
    [(ingest_orders_csv, "orders"), (ingest_reviews_csv, "order_reviews")],
)
def test_ingest_matches_reference_parser(spark, any_root, query, source):
    records = plain_csv.parse_records(
        read_rows(any_root, "csv_files"), source, SOURCES[source]
    )
    expected = [
        {STAGING_COLUMN_NAMES.get(name, name): value for name, value in record.items()}
        for record in records
    ]
    assert_rows(query(spark, any_root), expected)


def test_type_violations_match_reference_parse_failures(spark, any_root):
    expected = [
        (file["file_id"], record_number, name, file["source_name"], record[name])
        for file in read_rows(any_root, "csv_files")
        for record_number, record in enumerate(
            plain_csv.read(file["csv_text"])[1], start=1
        )
        for name, data_type in SOURCES.get(file["source_name"], {}).items()
        if record.get(name) is not None
        and plain_csv.parse_field(record[name], data_type) is None
    ]
    assert_rows(csv_type_violations(spark, any_root), expected)


def test_inferred_types_fit_every_value(spark, any_root):
    def infer_type(declared_type, raw_values):
        def all_parse_as(data_type):
            return all(
                plain_csv.parse_field(value, data_type) is not None
                for value in raw_values
                if value is not None
            )

        if declared_type == "timestamp_ntz":
            return (
                "timestamp" if raw_values and all_parse_as(declared_type) else "string"
            )
        if not raw_values or not all_parse_as("double"):
            return "string"
        all_integers = all(
            re.fullmatch(r"[+-]?\d+", value or "") for value in raw_values
        )
        return "bigint" if all_parse_as("bigint") and all_integers else "double"

    expected = []
    for source, (headers, records) in parse_sources(any_root).items():
        for name in distinct_column_names(headers):
            raw_values = [record.get(name) for record in records]
            data_type = infer_type(SOURCES.get(source, {}).get(name), raw_values)
            expected.append(
                (
                    source,
                    name,
                    data_type,
                    sum(name in header for header in headers),
                    raw_values.count(None),
                )
            )
    assert_rows(infer_csv_schema(spark, any_root), expected)


def test_landing_keeps_and_profiles_every_record(
    spark, at_either_scale, filled_root, tmp_path
):
    profile_df = land_sources(spark, filled_root, str(tmp_path))
    expected = []
    for source, (headers, records) in parse_sources(filled_root).items():
        columns_with_nulls = [
            name
            for name in distinct_column_names(headers)
            if any(record.get(name) is None for record in records)
        ]
        expected.append(
            (
                source,
                len(records),
                len(distinct_column_names(headers)),
                ", ".join(columns_with_nulls) or "(none)",
            )
        )
    assert_rows(profile_df, expected)
    for source, columns in SOURCES.items():
        records = plain_csv.parse_records(
            read_rows(filled_root, "csv_files"), source, columns
        )
        assert_rows(
            read_source(spark, str(tmp_path), source),
            [tuple(record.values())[1:] for record in records],
        )


def test_landing_preserves_extra_columns_and_unparseable_values(spark, tmp_path):
    text = 'product_id,product_weight_g,photos,File_ID,Product_ID\np1,"1,2 kg",3,x,y\np2,5,4,x,y\n'
    land_sources(
        spark,
        write_raw_folder(tmp_path / "raw", {"products.csv": text}),
        str(tmp_path / "landing"),
    )
    landed_df = find_source(
        spark, str(tmp_path / "landing"), "products", extra_columns=True
    ).drop("file_id")
    assert landed_df.columns == [
        "product_id",
        "product_weight_g",
        "photos",
        "File_ID_",
        "Product_ID_",
        "_misfits",
    ]
    assert dict(landed_df.dtypes)["photos"] == "bigint"
    assert sorted(collect_tuples(landed_df)) == [
        ("p1", None, 3, "x", "y", {"product_weight_g": "1,2 kg"}),
        ("p2", 5.0, 4, "x", "y", None),
    ]


def test_declared_columns_are_matched_case_sensitively(spark, tmp_path):
    text = "ORDER_ID,order_id,Customer_Id\nextra,o1,extra\n"
    land_sources(
        spark,
        write_raw_folder(tmp_path / "raw", {"orders.csv": text}),
        str(tmp_path / "landing"),
    )
    landed_df = read_source(spark, str(tmp_path / "landing"), "orders")
    assert_rows(landed_df.select("order_id", "customer_id"), [("o1", None)])


def test_source_names_are_resolved_from_supported_path_patterns(spark, tmp_path):
    paths = [
        "orders.csv",
        "orders/monday.csv",
        "shop_order_items_dataset.csv",
        "product_category_name_translation.csv",
        "geolocation.csv",
        "notes.csv",
        "old_orders.csv",
        "orders/readme.txt",
    ]
    files_df = read_csv_folder(
        spark, write_raw_folder(tmp_path, dict.fromkeys(paths, "a,b\n1,2\n"))
    )
    source_names = sorted(row.source_name for row in files_df.collect())
    assert source_names == [
        "category_translation",
        "geolocation",
        "order_items",
        "orders",
        "orders",
    ]


def test_rerun_overwrites_entire_landing_zone(spark, tmp_path):
    landing_path = str(tmp_path / "landing")
    land_sources(
        spark,
        write_raw_folder(
            tmp_path / "a",
            {"orders.csv": "order_id\no1", "sellers.csv": "seller_id\ns"},
        ),
        landing_path,
    )
    land_sources(
        spark,
        write_raw_folder(tmp_path / "b", {"orders.csv": "order_id\no2\n"}),
        landing_path,
    )
    assert list(read_landed_sources(spark, landing_path)) == ["orders"]
    assert collect_tuples(
        read_source(spark, landing_path, "orders").select("order_id")
    ) == [("o2",)]


@pytest.mark.parametrize(
    "records", ["o2", "o2,c2,extra", 'o2,"unclosed\no3,c3', 'o2,"c"2', 'o2,c"2"']
)
def test_malformed_csv_fails_and_preserves_previous_load(spark, tmp_path, records):
    landing_path = str(tmp_path / "landing")
    land_sources(
        spark,
        write_raw_folder(
            tmp_path / "good", {"orders.csv": "order_id,customer_id\no1,c1\n"}
        ),
        landing_path,
    )
    with pytest.raises(Exception, match="Malformed CSV"):
        land_sources(
            spark,
            write_raw_folder(
                tmp_path / "bad", {"orders.csv": f"order_id,customer_id\n{records}\n"}
            ),
            landing_path,
        )
    assert collect_tuples(
        read_source(spark, landing_path, "orders").select("order_id")
    ) == [("o1",)]


def test_landing_fails_without_a_known_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        land_sources(spark, write_raw_folder(tmp_path, {"notes.csv": "a\n1\n"}))


def test_unclosed_quote_in_large_file_fails(spark, tmp_path, cut_above):
    folder = write_raw_folder(
        tmp_path / "raw", {"orders.csv": 'order_id\n"o1\n' + "o2\n" * 20}
    )
    cut_above(0, 3)
    with pytest.raises(Exception, match="Malformed CSV"):
        land_sources(spark, folder, str(tmp_path / "landing"))


def to_csv_text(records, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def test_small_and_large_file_readers_land_identical_data(
    spark, tmp_path, small_blocks, cut_above
):
    single_line_texts = [
        text for text in TEXTS if not set(text) & set("\r\n\x00\ufeff")
    ]
    product_rows = [
        (text, weight, 7)
        for text in single_line_texts
        for weight in FIELD_TEXTS["double"]
    ]
    header = ("product_id", "product_weight_g", "photos")
    files = {
        "products/a [1], 100% {x}.csv": "\ufeff"
        + to_csv_text([header, *product_rows, ()], "\r\n"),
        "products/b.csv": to_csv_text(
            [record[::-1] for record in [header, *product_rows]], "\n"
        ),
        "geolocation.csv": "zip,latitude,city\n01037,-23.5,NA\n1,2,x",
        "orders.csv": 'order_id\norder_id\n#o1\n\\o2\\\n" o3, ""x"" "\n',
        "sellers.csv": "seller_id\ns1\n \n",
    }
    for i, text in enumerate(sorted(set(TEXTS) - set(single_line_texts))):
        files[f"products/c{i}.csv"] = to_csv_text([header, (text, 1, 2)], "\r\n")
    folder = write_raw_folder(tmp_path / "raw", files)
    profile_df = land_sources(spark, folder, str(tmp_path / "small"))
    cut_above(0)
    plain_sources_df = read_deliveries(spark, folder).plain.headers.select(
        "source_name"
    )
    assert_rows(
        plain_sources_df, [("geolocation",), ("orders",), ("products",), ("products",)]
    )
    assert_rows(
        land_sources(spark, folder, str(tmp_path / "large")), collect_tuples(profile_df)
    )
    for source in ("products", "geolocation", "sellers", "orders"):
        small_df, large_df = (
            find_source(spark, str(tmp_path / size), source, True)
            for size in ("small", "large")
        )
        assert large_df.dtypes == small_df.dtypes
        assert sorted(map(repr, large_df.collect())) == sorted(
            map(repr, small_df.collect())
        )


@pytest.mark.parametrize("records", ["o2", "o2,c2,extra", 'o2,c"2"'])
def test_malformed_record_in_large_file_fails(spark, tmp_path, cut_above, records):
    folder = write_raw_folder(
        tmp_path / "raw", {"orders.csv": f"order_id,customer_id\no1,c1\n{records}\n"}
    )
    cut_above(0)
    with pytest.raises(Exception, match="Malformed CSV"):
        land_sources(spark, folder, str(tmp_path / "landing"))


@pytest.mark.parametrize(
    "name",
    [
        "csv_type_violations",
        "infer_csv_schema",
        "ingest_orders_csv",
        "ingest_reviews_csv",
        "stream_land_sources",
    ],
)
def test_query_results_are_independent_of_file_size_threshold(
    spark, tmp_path, small_blocks, cut_above, name
):
    orders = [(f"o{i}", "bad" if i == 1500 else "2023-01-01") for i in range(1, 2001)]
    reviews = [
        (f"r{i}", "3x" if i == 900 else 3, "a\n\nb" * (i % 3)) for i in range(1, 2001)
    ]
    files = {
        "orders.csv": to_csv_text(
            [("order_id", "order_approved_at"), *orders[:9], (), *orders[9:]], "\n"
        ),
        "order_reviews.csv": to_csv_text(
            [("review_id", "review_score", "review_comment_message"), *reviews], "\r\n"
        ),
    }
    folder = write_raw_folder(tmp_path, files)
    whole_file_rows = collect_tuples(QUERIES[name](spark, folder))
    if name == "csv_type_violations":
        assert sorted(row[1] for row in whole_file_rows) == [900, 1500]
    cut_above(1000, 70)
    assert_rows(QUERIES[name](spark, folder), whole_file_rows)


def test_landing_accepts_uppercase_and_gzip_extensions_and_reports_unsupported_archives(
    spark, tmp_path
):
    paths = (
        "orders/a.csv",
        "orders/b.CSV",
        "orders/unfinished.csv.tmp",
        "notes.csv.zip",
    )
    folder = write_raw_folder(tmp_path, dict.fromkeys(paths, "order_id\no\n"))
    (tmp_path / "orders/c.csv.gz").write_bytes(gzip.compress(b"order_id\no\n"))
    (tmp_path / "sellers.csv.gz").write_bytes(
        gzip.compress(b'seller_id\n"two\nlines"\n')
    )
    assert_rows(
        land_sources(spark, folder),
        [("orders", 3, 1, "(none)"), ("sellers", 1, 1, "(none)")],
    )
    write_raw_folder(tmp_path, {"orders/d.csv.zip": "packed"})
    with pytest.raises(Exception, match="d.csv.zip"):
        land_sources(spark, folder)
