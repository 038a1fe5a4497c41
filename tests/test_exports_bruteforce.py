"""Staging of raw export lines against a plain-Python reading of the quoting rules."""

from __future__ import annotations

import os

from orderstar import jobs
from orderstar.schemas import EXPORT_COLUMNS, NULL_TOKENS


def py_split(line: str):
    """Fields of a line, or None when a quoted field does not close right before ; or the end."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                break
            fields.append("".join(buf))
            i = k + 1
            if i == n:
                return fields
            if line[i] != ";":
                return None
            i += 1
        else:
            k = line.find(";", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def py_stage(lines):
    out = {}
    for (f, no), line in lines.items():
        if no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = py_split(text)
        if fields is None or len(fields) > 13:
            continue
        values = [None if (i >= len(fields) or fields[i] in NULL_TOKENS) else fields[i] for i in range(13)]
        if values[6] is not None:
            values[6] = values[6].replace("$", "")
        out[(f, no)] = tuple(values)
    return out


def test_ingest_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines = {(r.export_file, r.line_no): r.line for r in jobs.read_table(spark, folder, "export_lines").collect()}
    want = py_stage(lines)
    got = {(r.export_file, r.line_no): tuple(r[c] for c in EXPORT_COLUMNS)
           for r in jobs.ingest_export(spark, folder).collect()}
    assert got == want
    parsed = {(r.export_file, r.line_no): r for r in jobs.parse_export_lines(spark, folder).collect()}
    for key, r in parsed.items():
        text = lines[key][:-1] if lines[key].endswith("\r") else lines[key]
        assert r.fields == py_split(text)
