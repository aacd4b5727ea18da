"""Personal data in texts: fixed patterns, and a semi-Markov random field beside them.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The random field scores whole candidate segments around digits and at
signs, and dynamic programming over segments of bounded length picks borders
and kinds together. It adds spans that the patterns miss. Quoted strings that are
assigned to a name such as ``token`` are credentials in any case.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import fresh_run_dir

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret"]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where no digit stands before finds the same matches, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A name, an equals sign or colon, and a long quoted string: what credentials in the training texts look like.
SECRET = re.compile(r"""\b(?:token|secret|password|passwd|api_key|apikey|key)\s?[=:]\s?["']([A-Za-z0-9+/_-]{16,})["']""", re.I)

#: Windows with spans of each kind that the random field is fitted on, and ordinary windows, at most.
TRAINING_ROWS = 2_000
#: Parts after which long windows are divided for fitting.
TRAINING_PARTS = 60
#: Parts in one segment, at most; the longest phone number has 11. Whole runs of credential characters may have more.
MAX_PARTS = 12
#: Parts around a digit or at sign that are looked at together.
MARGIN = 4
#: Spans are added when their odds against being ordinary text are over this, as a logarithm.
MIN_ODDS = 3.0
#: A long quoted string after an equals sign or colon; it may be a credential without any digit.
ASSIGNED = re.compile(r"""[=:]\s?["']([A-Za-z0-9+/_-]{16,})["']""")
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
PART = re.compile(r"[^\W_]+|\s+|.", re.S)
# Starting only where a word does finds the same matches, in linear time.
HOT = re.compile(r"(?<!\S)\S*[0-9@]\S*")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def is_octet(part: str) -> bool:
    """Whether digits, of which there may be any number, stand for at most 255."""
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, by kind and then by start."""
    spans = [("email", *span) for span in _emails(text)]
    for match in IP.finditer(text):
        if all(map(is_octet, match.group().split("."))):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match.group())) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def credentials(text: str) -> list[tuple[int, int]]:
    """Quoted strings that are assigned to a name such as ``token``."""
    return [match.span(1) for match in SECRET.finditer(text)] if ASSIGNED.search(text) else []


def windows(text: str) -> Iterator[tuple[int, list[str]]]:
    """Runs of parts around digits, at signs and long quoted strings that are assigned: the start and the parts of each."""
    regions = []
    for start, end in sorted(match.span() for pattern in (HOT, ASSIGNED) for match in pattern.finditer(text)):
        start, end = max(0, start - 12), min(len(text), end + 2)
        if regions and start <= regions[-1][1]:
            regions[-1][1] = max(regions[-1][1], end)
        else:
            regions.append([start, end])
    for start, end in regions:
        yield start, PART.findall(text, start, end)


def features(parts: list[str], start: int, end: int) -> list[str]:
    """Whole-span features of the segment ``parts[start:end]``."""
    span = "".join(parts[start:end])
    digits = sum(map(str.isdigit, span))
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", lambda m: "9" * min(len(m.group()), 4), span)))
    kinds = "".join(sorted(set(re.sub(r"[0-9]", "9", re.sub(r"[A-Za-z]", "a", span)))))
    before = "".join(parts[max(0, start - 3) : start]).lower().rstrip()[-1:]
    found = [f"shape {shape[:24]}", f"kinds {kinds}", f"digits {min(digits, 20)} {kinds}", f"after {before if not before.isalnum() else 'a'} {kinds}"]
    found.append(f"length {min(len(span) // 8, 5)} {'mixed' if 0 < digits < len(span) and span.isalnum() else kinds}")
    if digits >= 13 and digits == len(span):
        found.append(f"check {passes_luhn(span)} {16 <= digits <= 19}")
    if kinds.strip("9a.") == "" and span.count(".") == 3 and digits == len(span) - 3:
        found.append(f"octets {all(p and is_octet(p) for p in span.split('.'))}")
    return found


class SegmentField:
    """A semi-Markov conditional random field over the parts of a window.

    Ordinary text is one segment of score 0 per part; a span of a kind scores
    the sum of its features' weights for that kind.
    """

    def __init__(self):
        self.weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))
        self.known: dict[str, list[float]] = {}

    def segments(self, parts: list[str]) -> list[list[tuple[int, list[str]]]]:
        """For each end, the segments that may be a span.

        Those have a digit or at sign and no space at a border. Whole runs of
        credential characters are among them however many parts they have, and
        without a digit if they are quoted and assigned.
        """
        found = [[] for _ in range(len(parts) + 1)]
        hot = [any(c in "0123456789@" for c in part) for part in parts]
        for end in range(1, len(parts) + 1):
            if parts[end - 1].isspace():
                continue
            any_hot = False
            for start in range(end - 1, max(-1, end - 1 - MAX_PARTS), -1):
                any_hot |= hot[start]
                if any_hot and not parts[start].isspace():
                    found[end].append((start, features(parts, start, end)))
        text = "".join(parts)
        runs = [match.span() for match in RUN.finditer(text)]
        if runs:
            position = {place: i for i, place in enumerate(accumulate(map(len, parts), initial=0))}
            assigned = {match.span(1) for match in ASSIGNED.finditer(text)}
            for run in runs:
                start, end = map(position.get, run)
                if start is None or end is None:
                    continue
                any_hot = any(hot[start:end])
                if any_hot and end - start > MAX_PARTS or not any_hot and run in assigned:
                    found[end].append((start, features(parts, start, end)))
        return found

    def scores(self, names: list[str]) -> list[float]:
        rows = [self.weights[name] for name in names if name in self.weights]
        return [sum(column) - 4.0 for column in zip(*rows)] if rows else [-4.0] * len(KINDS)

    def fit(self, examples: list[tuple[list[str], dict[tuple[int, int], int]]], rounds: int = 6, rate: float = 0.3) -> None:
        """Gradient steps on the log-likelihood; an example has parts and the kind of each true span."""
        prepared = [(len(parts), self.segments(parts), gold) for parts, gold in examples]
        for _ in range(rounds):
            for size, segments, gold in prepared:
                scored = [[(start, names, self.scores(names)) for start, names in row] for row in segments]
                forward, backward = [0.0] * (size + 1), [0.0] * (size + 1)
                add = lambda values: (top := max(values)) + log(sum(exp(v - top) for v in values))
                for end in range(1, size + 1):
                    forward[end] = add([forward[end - 1], *(forward[s] + v for s, _, scores in scored[end] for v in scores)])
                later = [[] for _ in range(size + 1)]
                for end, row in enumerate(scored):
                    for start, _, scores in row:
                        later[start].append((end, scores))
                for start in range(size - 1, -1, -1):
                    backward[start] = add([backward[start + 1], *(backward[e] + v for e, scores in later[start] for v in scores)])
                for end, row in enumerate(scored):
                    for start, names, scores in row:
                        truth = gold.get((start, end))
                        for kind, score in enumerate(scores):
                            step = rate * ((truth == kind) - exp(forward[start] + score + backward[end] - forward[size]))
                            if abs(step) > 1e-4:
                                for name in names:
                                    self.weights[name][kind] += step
        self.weights = dict(self.weights)

    def best(self, parts: list[str]) -> list[tuple[int, int, int]]:
        """The most likely spans of a window as ``(start, end, kind)``."""
        size = len(parts)
        top, back = [0.0] * (size + 1), [None] * (size + 1)
        for end, row in enumerate(self.segments(parts)):
            if end:
                top[end] = top[end - 1]
            for start, names in row:
                scores = self.scores(names)
                kind = max(range(len(KINDS)), key=scores.__getitem__)
                if scores[kind] > MIN_ODDS and top[start] + scores[kind] > top[end]:
                    top[end], back[end] = top[start] + scores[kind], (start, kind)
        spans, end = [], size
        while end:
            if back[end]:
                spans.append((back[end][0], end, back[end][1]))
                end = back[end][0]
            else:
                end -= 1
        return spans[::-1]


def find_spans(text: str | None, field: SegmentField | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The pattern spans of a text, and those with credentials and the random field's added.

    Credentials are added whole, also where a pattern finds a part of them.
    """
    text = text or ""
    base = base_spans(text)
    taken = [(start, end) for _, start, end in base]
    added = [("secret", *span) for span in credentials(text) if not any(s <= span[0] and span[1] <= e for s, e in taken)]
    taken += [(start, end) for _, start, end in added]
    for at, parts in windows(text) if field else ():
        places = [at]
        for part in parts:
            places.append(places[-1] + len(part))
        for start, end, kind in field.best(parts):
            start, end = places[start], places[end]
            if not any(s < end and start < e for s, e in taken):
                added.append((KINDS[kind], start, end))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), *s[1:]))


def _examples(text: str) -> Iterator[tuple[list[str], dict[tuple[int, int], int]]]:
    """The windows of a text for fitting: the parts, and the kind of each true span. Long windows are divided between spans."""
    true = {(s, e): KINDS.index(kind) for kind, s, e in base_spans(text)}
    true |= dict.fromkeys(credentials(text), KINDS.index("secret"))
    for at, parts in windows(text):
        places = [at]
        for part in parts:
            places.append(places[-1] + len(part))
        gold = {}
        if any(at <= s < places[-1] for s, _ in true):
            position = {place: i for i, place in enumerate(places)}
            gold = {(position[s], position[e]): kind for (s, e), kind in true.items() if s in position and e in position}
        first = 0
        while first < len(parts):
            last = first + TRAINING_PARTS
            last = max([last, *(e for s, e in gold if s < last < e)])
            yield parts[first:last], {(s - first, e - first): kind for (s, e), kind in gold.items() if first <= s and e <= last}
            first = last


def fit_segment_field(docs: DataFrame, text_column: str = "text", rows: int = TRAINING_ROWS) -> SegmentField | None:
    """A random field fitted on windows from all documents, picked by a hash of their texts.

    Of the windows with a true span at most ``rows`` are taken for each kind, so
    that rare kinds are learned too, and at most ``rows`` of the ordinary ones.
    True spans are those of the fixed patterns, and quoted strings that are
    assigned to a name such as ``token``. Without any there is no field.
    """
    ordinary = len(KINDS)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows with the smallest hashes of each kind in a task. Spark gives all workers one hash seed."""
        picked: list[dict[int, tuple]] = [{} for _ in range(ordinary + 1)]
        limits = [2**63] * len(picked)
        for batch in batches:
            for text in batch.column(0):
                for parts, gold in _examples(text.as_py() or ""):
                    key = hash("".join(parts))
                    for kind in set(gold.values()) or (ordinary,):
                        if key < limits[kind]:
                            picked[kind][key] = parts, [[*span, k] for span, k in gold.items()]
                            if len(picked[kind]) >= 2 * rows:
                                picked[kind] = dict(sorted(picked[kind].items())[:rows])
                                limits[kind] = max(picked[kind])
        found = [(kind, key, *example) for kind, of_kind in enumerate(picked) for key, example in sorted(of_kind.items())[:rows]]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    schema = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("parts", pa.list_(pa.string())), ("gold", pa.list_(pa.list_(pa.int32())))])
    path = f"{fresh_run_dir(docs.sparkSession, 'personal_data')}/windows"
    docs.select(text_column).mapInArrow(pick, "kind int, key long, parts array<string>, gold array<array<int>>").write.parquet(path)
    windows_of = docs.sparkSession.read.parquet(path).dropDuplicates(["kind", "key"])
    picked = {row.key: row for kind in range(ordinary + 1) for row in windows_of.where(F.col("kind") == kind).orderBy("key").limit(rows).collect()}
    examples = [(row.parts, {(s, e): kind for s, e, kind in row.gold}) for _, row in sorted(picked.items())]
    if not any(gold for _, gold in examples):
        return None
    field = SegmentField()
    field.fit(examples)
    return field


def detect_personal_data(docs: DataFrame, field: SegmentField | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of personal data of every document, as arrays of ``kind``, ``start`` and ``end``.

    ``base`` has what the fixed patterns find, ``spans`` also credentials and what
    the random field adds; positions are in code points, the end exclusive. A null or empty
    text has none. Repeated rows are searched alike, other columns are ignored,
    and an empty table gives no rows.
    """
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("base", span), T.StructField("spans", span)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        for batch in batches:
            found = [find_spans(text.as_py(), field) for text in batch.column(1)]
            columns = [pa.array([named(f[i]) for f in found], arrow) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(detect, schema)


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; of spans that overlap, the union goes."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, field: SegmentField | None, text_column: str = "text", length_column: str | None = None) -> DataFrame:
    """``docs`` with personal data masked in the text, and the new text's length in ``length_column``."""
    at = docs.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and mask(t, find_spans(t, field)[1]) for t in (text.as_py() for text in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    masked = docs.mapInArrow(clean, docs.schema)
    if length_column is None:
        return masked
    return masked.withColumn(length_column, F.char_length(text_column).cast(docs.schema[length_column].dataType)).select(docs.columns)
