"""Reference CSV parser built on the Python standard library, used to verify the Spark jobs."""

import csv
import io
import math
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

from paytally.functions.typed_text import NULL_VALUES


def read(csv_text):
    """Parse CSV text into a header and a list of record dicts with string or ``None`` values."""
    header, *raw_records = filter(
        None, csv.reader(io.StringIO(csv_text.removeprefix("\ufeff"), newline=""))
    )
    records = [
        [None if text in NULL_VALUES else text for text in record]
        for record in raw_records
    ]
    return header, [dict(zip(header, record, strict=True)) for record in records]


def _parse_timestamp(text):
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp
        if text in (timestamp.isoformat(" ", "seconds"), timestamp.date().isoformat())
        else None
    )


def _parse_number(text, data_type):
    if not set(text) <= set("0123456789+-.eE") or not math.isfinite(float(text)):
        return None
    if data_type == "double":
        return float(text)
    int_value = int(Decimal(text))
    return (
        int_value
        if int_value == Decimal(text) and -(2**63) <= int_value < 2**63
        else None
    )


def parse_field(text, data_type):
    """Parse a field as ``data_type``, returning ``None`` if it is missing or invalid."""
    if text is None or data_type == "string":
        return text
    with suppress(ValueError):
        return (
            _parse_timestamp(text)
            if data_type == "timestamp_ntz"
            else _parse_number(text, data_type)
        )
    return None


def parse_records(files, source, schema):
    """Parse one source's files into records with ``file_id`` and typed columns."""
    return [
        {"file_id": file["file_id"]}
        | {
            name: parse_field(record.get(name), data_type)
            for name, data_type in schema.items()
        }
        for file in files
        if file["source_name"] == source
        for record in read(file["csv_text"])[1]
    ]
