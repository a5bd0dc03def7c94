"""Standard-library reference parsers for receipt files, used to verify Spark's results."""

import csv
import io
import json
import re
import zipfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def parse_integer(text, bits):
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        raise ValueError(text)
    return int(text)


def numeral(text):
    if not re.fullmatch(NUMBER_PATTERN, text, re.ASCII):
        raise ValueError(text)
    return Decimal(text)


def price(text):
    if abs(numeral(text)) >= Decimal("9999999999.995"):
        raise ValueError(text)
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def time(text, pattern="%Y-%m-%d %H:%M:%S"):
    value = datetime.strptime(text, pattern)
    if value.strftime(pattern) != text:
        raise ValueError(text)
    return value


RECEIPT_PARSERS = {
    "receipt_id": lambda text: parse_integer(text, 64),
    "po_id": lambda text: parse_integer(text, 64),
    "line_no": lambda text: parse_integer(text, 32),
    "quantity": lambda text: parse_integer(text, 32),
    "unit_price": price,
    "received_at": time,
    "remark": str,
}
TYPE_PARSERS = {
    "int": lambda text: parse_integer(text, 32),
    "bigint": lambda text: parse_integer(text, 64),
    "double": numeral,
    "date": lambda text: time(text, "%Y-%m-%d"),
    "timestamp": time,
    "boolean": lambda text: ["true", "false"].index(text.lower()),
}


def read_first_csv_member(data):
    """Return the bytes of the first top-level CSV member by name, or ``None`` if there is none or the ZIP is invalid."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data or b""))
    except zipfile.BadZipFile:
        return None
    names = sorted(
        name for name in archive.namelist() if re.fullmatch(r"[^/]*\.csv", name)
    )
    return archive.read(names[0]) if names else None


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def split(data, delimiter):
    """Parse CSV bytes into a header and records, each a list of fields."""
    lines = [
        line for line in re.split(r"\r?\n", (data or b"").decode("utf-8-sig")) if line
    ]
    records = [next(csv.reader([line], delimiter=delimiter or ",")) for line in lines]
    return (records[0], records[1:]) if records else ([], [])


def parse_csv_receipts(data, delimiter):
    """Return a CSV file's valid records and the number of malformed records."""
    header, records = split(data, delimiter)
    valid_records = []
    for record in records:
        try:
            fields = dict(zip(map(str.lower, header), record, strict=True))
            valid_records.append(
                tuple(
                    parse(fields[name]) if fields.get(name) else None
                    for name, parse in RECEIPT_PARSERS.items()
                )
            )
        except ValueError:
            continue
    return valid_records, len(records) - len(valid_records)


def parse_json_receipts(data):
    valid_records = []
    for line in (data or b"").decode("utf-8-sig").split("\n"):
        try:
            fields = json.loads(line, parse_float=Decimal)
            values = [fields.get(name) for name in RECEIPT_PARSERS]
            if not any(isinstance(value, str) for value in values[:5]):
                valid_records.append(
                    tuple(
                        v if v is None else parse(str(v))
                        for v, parse in zip(values, RECEIPT_PARSERS.values())
                    )
                )
        except (ValueError, AttributeError):
            continue
    return valid_records


def inferred_type(values):
    for type_name, parse in TYPE_PARSERS.items() if values else ():
        try:
            for value in values:
                parse(value)
        except ValueError:
            continue
        return type_name
    return "string"
