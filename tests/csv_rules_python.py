"""A plain-Python restatement of the CSV record rules, used to check the Spark classifier."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

BIGINT = re.compile(r"^[+-]?[0-9]+$")
DOUBLE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIMESTAMP = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def fits(value: str, type_name: str) -> bool:
    import datetime as dt
    if type_name == "bigint":
        return bool(BIGINT.match(value)) and -2**63 <= int(value) < 2**63
    if type_name == "double":
        return bool(DOUBLE.match(value))
    if type_name == "timestamp_ntz":
        if not TIMESTAMP.match(value):
            return False
        try:
            dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    return True


def fields_of(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text)))


def by_file(rows):
    files = defaultdict(list)
    for record_id, file_name, text in rows:
        files[file_name].append((record_id, text))
    return {f: sorted(recs) for f, recs in files.items()}


def classify(rows, type_of):
    """Yield (file, record_id, reason, column_name, fields) for every data record; reason None if accepted."""
    for file_name, recs in by_file(rows).items():
        names = fields_of(recs[0][1])
        for record_id, text in recs[1:]:
            if text.strip() == "":
                continue
            fields = fields_of(text)
            if len(fields) > len(names):
                yield file_name, record_id, "too_many_fields", None, fields
                continue
            bad = None
            for name, value in zip(names, fields):
                if value != "" and not fits(value, type_of(name)):
                    bad = name
                    break
            yield file_name, record_id, ("bad_value" if bad else None), bad, fields


def detect(rows):
    """{(file, column): (position, type)} by the narrowest type every considered value fits."""
    out = {}
    for file_name, recs in by_file(rows).items():
        names = fields_of(recs[0][1])
        values = defaultdict(list)
        for _, text in recs[1:]:
            if text.strip() == "":
                continue
            fields = fields_of(text)
            if len(fields) > len(names):
                continue
            for name, value in zip(names, fields):
                if value != "":
                    values[name].append(value)
        for i, name in enumerate(names):
            vals = values[name]
            kind = "string"
            if vals:
                for candidate in ("bigint", "double", "timestamp_ntz"):
                    if all(fits(v, candidate) for v in vals):
                        kind = candidate
                        break
            out[(file_name, name)] = (i + 1, kind)
    return out
