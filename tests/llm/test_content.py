"""Quality rules and personal data; all contact data and credentials here are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.boosting import fit_trees
from ledgerline.llm.personal_data import (
    SegmentField,
    base_spans,
    detect_personal_data,
    features,
    find_spans,
    fit_segment_field,
    mask,
    mask_personal_data,
    windows,
)
from ledgerline.llm.quality import FEATURES, fit_quality_model, judge_documents, keep_good_documents, statistics

from .conftest import SCHEMA, prose


def test_trees_learn_and_keep_directions():
    rnd = np.random.default_rng(1)
    x = rnd.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.7)).astype(float)
    model = fit_trees(x[:1000], y[:1000], [0, 0, 0])
    assert ((model.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95
    model = fit_trees(x, (x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) > 0.5).astype(float), [1, 0, -1])
    line = np.linspace(0, 1, 200)
    for feature, sign in ((0, 1), (2, -1)):
        row = np.full((200, 3), 0.4)
        row[:, feature] = line
        assert (sign * np.diff(model.probability(row)) >= -1e-12).all()


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    number = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if number[window] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_plain_limits(documents, no_documents):
    texts = {row.doc_id: row.text for row in documents.collect()}
    for row in judge_documents(documents, None).collect():
        assert tuple(row)[1:6] == counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words) == (not row.kept)
    assert judge_documents(no_documents, None).count() == 0


def test_share_of_capitals_does_not_depend_on_length():
    at = list(FEATURES).index("capitals")
    for length in (400, 3_000, 3_996, 4_000, 5_996, 50_000):
        assert statistics("Abc " * (length // 4))[1][at] == 0.25
    assert statistics("")[1][at] == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean prose, and the same with symbols after its words."""
    rows = [(i, prose(i, 60) if i % 2 else re.sub(r"(\w+)", r"\1***", prose(i, 60)), *["x"] * 4) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, None), (None, 1), (999, 0)], "doc_id long, quality int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_quality_of_documents_without_a_label(labelled):
    docs, labels = labelled
    model = fit_quality_model(docs, labels)
    kept = keep_good_documents(docs.where("doc_id >= 200"), model)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i in range(200, 400) if i % 2}
    assert fit_quality_model(docs, labels.where("quality = 1")) is None


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans():
    text = "a.b@c.d@e.f 1.2.3.4.5 256.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (234) 555-1234. +12 @x.y " + "7" * 40_000
    found = base_spans(text)
    assert [(kind, text[start:end]) for kind, start, end in found] == [
        ("email", "a.b@c.d"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (234) 555-1234"),
    ]
    for kind, start, end in found:
        assert (start, end) in {match.span() for match in re.finditer(PATTERNS[kind], text[:200])}


def test_random_field_adds_credentials(spark, documents, no_documents):
    line = 'word token = "{:040x}" then +1 (234) 555-{:04d} or me{}@mail.example.com, 10.2.3.{} end'
    rows = [(i, f"{prose(i, 12)} {line.format(i * 7919**9 % 16**40, i, i, i)} {prose(i + 1, 9)} {i + 10}", *["x"] * 4) for i in range(150)]
    docs = spark.createDataFrame(rows, SCHEMA)
    field = fit_segment_field(docs.where("doc_id < 100"))
    for _, text, *_ in rows[100:]:
        base, spans = find_spans(text, field)
        assert [s for s in spans if s in base] == base
        assert [text[a:b] for kind, a, b in spans if kind == "secret"] == re.findall(r'"(\w+)"', text)
        assert len(spans) == 4
    masked = mask_personal_data(docs.where("doc_id >= 100"), field)
    assert masked.columns == docs.columns
    assert all("[SECRET]" in row.text and "@" not in row.text for row in masked.collect())
    assert all(not row.base for row in detect_personal_data(documents, field).collect())
    assert fit_segment_field(no_documents) is None
    assert detect_personal_data(no_documents, field).count() == 0


def test_random_field_learns_rare_kinds(spark):
    """A few documents full of numbers, and one long one, must not keep credentials from being learned."""
    numbers = "".join(f"{prose(i, 6)} {i + 100} " for i in range(300))
    secret = 'word token = "{:040x}" end'
    rare = [secret.format(i * 7919**9 % 16**40) for i in range(40)]
    docs = spark.createDataFrame([(i, f"{i} {numbers}", *["x"] * 4) for i in range(20)] + [(99, numbers + prose(7, 60).join(rare), *["x"] * 4)], SCHEMA)
    field = fit_segment_field(docs, rows=100)
    text = secret.format(7907**10 % 16**40)
    assert [text[a:b] for kind, a, b in find_spans(text, field)[1] if kind == "secret"] == re.findall(r'"(\w+)"', text)


def test_credentials_of_any_shape():
    """Made-up credentials without digits, with many separators, and with a card number inside."""
    dashed = "aB/dE+f-Gh_i/jK+l-Mn_o/pQ+r-St_u/vW+x9"
    for secret in ("correct-horse-battery-staple", dashed, "ab-4111111111111111-cd"):
        text = f'word 12 password = "{secret}" end'
        base, spans = find_spans(text, None)
        assert [text[a:b] for kind, a, b in spans if kind == "secret"] == [secret]
        assert secret[:5] not in mask(text, spans) and secret[-5:] not in mask(text, spans)
    field = SegmentField()
    for text, secret in (('phrase: "correct-horse-battery-staple" end', "correct-horse-battery-staple"), (f"see {dashed} end", dashed)):
        (_, parts), = windows(text)
        found = {"".join(parts[start:end]) for end, row in enumerate(field.segments(parts)) for start, _ in row}
        assert secret in found


def test_numbers_of_any_length():
    digits = "1234567890" * 500
    assert [span[0] for span in base_spans("0" * 5000 + ".1.1.1")] == ["ip"]
    assert base_spans(f"{digits}.1.1.1") == []
    parts = [digits, ".", "1", ".", "1", ".", "1"]
    assert "octets False" in features(parts, 0, len(parts))
    assert "octets True" in features(["0" * 5000, *parts[1:]], 0, len(parts))
