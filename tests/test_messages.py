"""Message jobs against a brute-force Python version built with ``re``, ``unicodedata`` and ``hashlib``."""

import hashlib
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from signalworks.plans import messages as ms
from tests.oracle import assert_matches

FLAGS = re.IGNORECASE


def _lines(root):
    t = pq.read_table(f"{root}/messages.parquet").to_pylist()
    return sorted(t, key=lambda r: r["line_no"])


def _parse(line):
    if "\t" in line:
        label, text = line.split("\t", 1)
    else:
        label, text = line, None
    valid = label in ("ham", "spam") and text is not None and text.strip() != ""
    return label, text, valid


def _normalize(text):
    s = unicodedata.normalize("NFKC", text).replace("\x00", "")
    return re.sub(r"\s+", " ", s).strip()


def _expected(root):
    rows = []
    for r in _lines(root):
        label, text, valid = _parse(r["line"])
        if not valid:
            continue
        norm = _normalize(text)
        rows.append((r["line_no"], r["batch_id"], label, norm, hashlib.sha256(norm.lower().encode()).hexdigest()))
    first = {}
    for line_no, _, _, _, h in rows:
        first[h] = min(first.get(h, line_no), line_no)
    return rows, first


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_line_parse_matches_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_matches(ms.message_line_parse(spark, root), ms.MESSAGE_LINE_PARSE_SQL, root)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_normalize_dedup_matches_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    rows, first = _expected(root)
    want = sorted((n, lab, norm, h, n == first[h]) for n, _, lab, norm, h in rows)
    got = sorted(tuple(r) for r in ms.message_normalize_dedup(spark, root).collect())
    assert got == want


def _redact(text):
    count = 0
    for pattern, token in ms.REDACTIONS:
        text, n = re.subn(pattern, token, text, flags=FLAGS)
        count += n
    return text, count


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_redaction_matches_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    rows, _ = _expected(root)
    want = {}
    for n, _, _, norm, _ in rows:
        red, k = _redact(norm)
        length = len(red)
        denom = max(length, 1)
        want[n] = (red, length, len(red.split()), sum(c.isdigit() for c in red) / denom,
                   sum(c.isupper() for c in red) / denom, k)
    got = {r["line_no"]: tuple(r)[1:] for r in ms.message_pii_redaction(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:3] == w[:3] and g[5] == w[5], (k, g, w)
        assert abs(g[3] - w[3]) < 1e-12 and abs(g[4] - w[4]) < 1e-12


def test_redaction_known_answer(spark):
    # Made-up message text for the test.
    text = "Call +44 (20) 7946 0958 or mail jo.bloggs@mail.example, see www.site.example/x and win £250.00 now"
    df = spark.createDataFrame([(text,)], "t string")
    from pyspark.sql import functions as F
    red, n = ms.redact(F.col("t"))
    row = df.select(red.alias("r"), n.alias("n")).first()
    for token in ("<URL>", "<EMAIL>", "<PHONE>", "<MONEY>"):
        assert token in row["r"]
    assert row["n"] == 4


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_batch_ledger_matches_python(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    rows, first = _expected(root)
    valid = {n: h for n, _, _, _, h in rows}
    batches = {}
    for r in _lines(root):
        batches.setdefault(r["batch_id"], []).append(r)
    want = {}
    for b, rs in batches.items():
        nums = [r["line_no"] for r in rs]
        v = [n for n in nums if n in valid]
        reps = sum(1 for n in v if first[valid[n]] < n)
        digest = hashlib.sha256("\n".join(r["line"] for r in rs).encode()).hexdigest()
        want[b] = (len(rs), len(v), len(rs) - len(v), reps, min(nums), max(nums), digest)
    got = {r["batch_id"]: tuple(r)[1:] for r in ms.message_batch_ledger(spark, root).collect()}
    assert got == want


def test_leakage_audit_checks(spark, sf001):
    out = {r["check_name"]: r for r in ms.message_leakage_audit(spark, sf001).collect()}
    assert set(out) == {"url_left", "email_left", "label_word"}
    assert out["url_left"]["rows_flagged"] == 0 and out["email_left"]["passed"]
