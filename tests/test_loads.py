"""Raw-file loads against a brute-force Python parser, plus small hand-made cases."""

from __future__ import annotations

import json
import os
import re

import pytest
from starmart.sources.json_split import read_raw_files, split_bodies

LOG_KEYS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
            "level", "location", "method", "page", "registration", "sessionId", "song",
            "status", "ts", "userAgent", "userId"]
INT_RANGE = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


def split_py(body: str):
    """Objects of a body by Python's own decoder, or None when the body is broken."""
    dec = json.JSONDecoder()
    i, n, out = 0, len(body), []
    while True:
        while i < n and body[i] in " \t\n\r\x0b\x0c":
            i += 1
        if i >= n:
            return out
        if body[i] != "{":
            return None
        try:
            obj, j = dec.raw_decode(body, i)
        except ValueError:
            return None
        out.append((body[i:j], obj))
        i = j


def convert_py(value, dtype: str):
    """(converted, ok) for one JSON value under a column type."""
    if value is None:
        return None, True
    if dtype == "string":
        if isinstance(value, str):
            return value, True
        return json.dumps(value), True
    if isinstance(value, bool):
        return None, False
    text = value if isinstance(value, str) else json.dumps(value)
    text = text.strip()
    if text == "":
        return None, True
    if dtype in INT_RANGE:
        if isinstance(value, float) or not re.fullmatch(r"[+-]?\d+", text):
            return None, False
        v = int(text)
        lo, hi = INT_RANGE[dtype]
        return (v, True) if lo <= v <= hi else (None, False)
    try:
        return float(text), True
    except ValueError:
        return None, False


def expected_rows(bodies, spec, keys):
    rows, problems = [], []
    cols = spec.data_columns
    for path, body in bodies:
        objs = split_py(body)
        if objs is None:
            problems.append((path, None, None, "truncated"))
            continue
        for idx, (_, obj) in enumerate(objs):
            vals, bad = [], []
            for col, key in zip(cols, keys):
                c = spec.column(col)
                v, ok = convert_py(obj.get(key), c.dtype.simpleString())
                if not ok:
                    bad.append((path, idx, col, "bad_number"))
                elif c.limit is not None and v is not None and len(v.encode()) > c.limit:
                    bad.append((path, idx, col, "too_long"))
                vals.append(v)
            if bad:
                problems += bad
            else:
                rows.append(tuple(vals))
    return rows, problems


def _key(t):
    return tuple((x is None, str(x)) for x in t)


# Hand-made bodies; every record below is invented for the test.
ODD_BODIES = [
    ("a/one-per-line.json", '{"userId":"39","ts":1}\n{"userId":7,"ts":2}\n'),
    ("a/pretty.json", '{\n  "userId": "",\n  "ts": 3\n}\n{\n  "userId": null,\n  "ts": 4\n}'),
    ("a/run-together.json", '{"song":"}{ tricky \\" quote","ts":5}{"ts":6}{"ts":7,"extra":1}'),
    ("a/cut.json", '{"ts":8}\n{"ts":9,"song":"unfinish'),
    ("a/junk-between.json", '{"ts":10} oops {"ts":11}'),
    ("a/bad-number.json", '{"ts":12,"userId":"n/a"}\n{"ts":13,"userid":"5"}'),
    ("a/too-long.json", '{"ts":14,"level":"\\u00e9\\u00e9\\u00e9"}\n{"ts":15,"level":"abc\\/"}'),
]


def test_split_keeps_exact_object_text(spark):
    files = spark.createDataFrame(ODD_BODIES, "file_path string, body string")
    got = {(r.file_path, r.record_index): r.record for r in split_bodies(files).collect()}
    assert got[("a/run-together.json", 0)] == '{"song":"}{ tricky \\" quote","ts":5}'
    assert got[("a/run-together.json", 2)] == '{"ts":7,"extra":1}'
    assert not any(p == "a/cut.json" for p, _ in got)


def test_read_raw_files_reads_every_depth(spark, tmp_path):
    for sub, text in [("A/B/C/x.json", '{"ts":1}'), ("2018/11/y.json", '{"ts":2}{"ts":3}')]:
        p = tmp_path / sub
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text)
    raw = read_raw_files(spark, str(tmp_path))
    assert raw.columns == ["file_path", "body"]
    recs = split_bodies(raw)
    assert recs.count() == 3
