"""Small test corpora. All texts are synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

_random = random.Random(0)
VOCABULARY = [
    "".join(_random.choices(string.ascii_lowercase, k=_random.randint(2, 9)))
    for _ in range(3000)
]


def generate_text(num_words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "two words",
    "  Two\tWORDS \n",
    "ends in a space ",
    "naïve café 東京 😀😀 \x00 no break 　wide   em\x85next\x1c\x1f sep",
    "it's  we'll\n\n  I'M 12345 ٣٤٥ ²  \n x <|endoftext|> \\ ",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "x" * 30_000,
    generate_text(120_000, "long"),
]


def make_documents_df(spark, texts, ids=None, **extra_columns):
    """Create a documents DataFrame with three partitions, numbered from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([value] * len(texts), pa.string())
        for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_labels_df(spark, **columns):
    """Create a labels DataFrame with document IDs starting at 0."""
    arrays = {name: pa.array(values, pa.int32()) for name, values in columns.items()}
    num_rows = len(next(iter(arrays.values())))
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(range(num_rows), pa.int64())} | arrays)
    )


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def read_table_rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def read_document_texts(root):
    return [
        row["text"]
        for row in sorted(
            read_table_rows(root, "documents"), key=lambda row: row["doc_id"]
        )
    ]
