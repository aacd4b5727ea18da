"""Exact and near duplicates, repeated passages and shards against brute force."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import near_duplicates, repeated_passages
from ledgerline.llm.components import connected_components
from ledgerline.llm.exact_dedup import drop_copies, duplicate_groups
from ledgerline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.sharding import assign_shards, cut_groups
from ledgerline.llm.suffix_order import sorted_order

from .conftest import SCHEMA, prose


def exact_groups(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")].append(row)
    expected = Counter()
    for group in groups.values():
        best = min(group, key=lambda row: (-len(row.text or ""), row.doc_id is None, row.doc_id or 0)).doc_id
        expected.update((row.doc_id, best, len(group), row.doc_id == best) for row in group)
    return expected


@pytest.mark.parametrize("digest", [None, lambda content: F.unhex(F.hex(F.length(content) % 7))])
def test_exact_groups(documents, digest):
    """A digest that many texts share must not change the groups."""
    found = duplicate_groups(documents, **({"digest": digest} if digest else {}))
    assert Counter(tuple(row)[:4] for row in found.collect()) == exact_groups(documents.collect())


def test_dropping_copies_keeps_one_row_of_each(documents, no_documents):
    kept = drop_copies(documents)
    assert kept.columns == documents.columns
    contents = [re.sub(r"[\x20\x09-\x0D]", "", row.text or "") for row in kept.collect()]
    assert sorted(contents) == sorted({re.sub(r"[\x20\x09-\x0D]", "", row.text or "") for row in documents.collect()})
    assert drop_copies(no_documents).count() == 0


def near_groups(rows):
    sets, parent = [], list(range(len(rows)))
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    least = {}
    for i, row in enumerate(rows):
        if row.doc_id is not None:
            least[root(i)] = min(row.doc_id, least.get(root(i), row.doc_id))
    return Counter((row.doc_id, len(sets[i]), least.get(root(i))) for i, row in enumerate(rows))


def test_near_groups(documents, no_documents):
    assert Counter(map(tuple, near_duplicate_groups(documents).collect())) == near_groups(documents.collect())
    assert near_duplicate_groups(no_documents).count() == 0


def test_common_shingles_are_counted_in_all_documents(spark, monkeypatch):
    """One shingle is in 8 of 9,000 documents, one in 7, and all others are in one."""
    monkeypatch.setattr(near_duplicates, "COUNTED_DOCUMENTS", 1_000)
    text = F.when(F.col("id") % 1200 == 5, "in eight of the documents").when(F.col("id") % 1300 == 6, "in seven of the documents")
    docs = spark.range(9_000, numPartitions=12).select(F.coalesce(text, F.concat(F.lit("a b c d "), "id")).alias("text"))
    assert len(near_duplicates.common_shingles(docs, "text")) == 1
    assert len(near_duplicates.common_shingles(docs.limit(0), "text")) == 0


def test_near_groups_in_a_large_group(spark, monkeypatch):
    """Texts that drift apart from the first share keys with it, but are linked only with each other."""
    monkeypatch.setattr(near_duplicates, "PAIRED", 3)
    rnd, words, rows = random.Random(4), prose(5, 90).split(), []
    for i in range(40):
        words[rnd.randrange(90)] = f"new{i}"
        rows.append((i, " ".join(words), *["x"] * 4))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == near_groups(docs.collect())


def test_dropping_near_duplicates(documents):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = {row.doc_id for row in kept.collect()}
    assert ids == {row[0] for row in near_groups(documents.collect()) if row[0] == row[2]} | {None}


def test_near_duplicates_with_null_and_repeated_ids(spark):
    """Pairs of near copies: both without an id, one without, and two pairs that share an id."""
    one, two, three, four = ([prose(seed, 80), prose(seed, 80) + " more"] for seed in (61, 62, 63, 64))
    ids = [(None, None), (None, 5), (7, 3), (7, 8)]
    rows = [(i, text, *["x"] * 4) for pair, texts in zip(ids, (one, two, three, four)) for i, text in zip(pair, texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == near_groups(docs.collect())
    kept = [(row.doc_id, row.text) for row in drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and {(5, two[1]), (3, three[1]), (7, four[0])} < set(kept)
    assert len({(None, text) for text in one} & set(kept)) == 1


def test_components_of_a_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7)], "a long, b long")
    found = {row.node: row.root for row in connected_components(links, str(tmp_path)).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {100: 99}


def test_suffix_order():
    rnd = random.Random(1)
    for _ in range(300):
        strings = [b"long common part"[: rnd.randint(0, 16)] + bytes(rnd.choices(b"ab", k=rnd.randint(0, 20))) for _ in range(12)]
        assert [strings[i] for i in sorted_order(strings)] == sorted(strings)


def test_borders_of_repeated_strings(monkeypatch):
    """The same borders as from all pairs of each group, also when strings are compared a few at a time."""
    rnd, base = random.Random(3), bytes(random.Random(4).choices(b"abc", k=400))
    texts, starts, expected = [], [], []
    for size in (1, 2, 30, 1, 2, 2, 15):
        group = []
        for _ in range(size):
            left, right = rnd.randint(0, 168), rnd.randint(32, 200)
            before = (bytes(rnd.choices(b"xy", k=168)) + base[200 - left : 200])[-rnd.choice([168, 168, 90]) :]
            group.append((before, (base[200 : 200 + right] + bytes(rnd.choices(b"xy", k=200)))[: rnd.choice([200, 200, 120])]))
        starts.append(len(texts))
        texts += group
        for i, (before, after) in enumerate(group):
            found = []
            for other, later in group[:i] + group[i + 1 :]:
                common = [len(os.path.commonprefix(pair)) for pair in ((before[::-1], other[::-1]), (after, later))]
                if sum(common) >= 200:
                    found.append(common)
            expected.append(tuple(map(max, zip(*found))) if found else None)
    assert 10 < len(expected) - expected.count(None) < len(expected)
    for cells in (1_000_000, 50):
        monkeypatch.setattr(repeated_passages, "CELLS", cells)
        assert repeated_passages.borders(texts, starts) == expected


@pytest.mark.parametrize("together", [2, 200])
def test_repeated_passages(documents, no_documents, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
    rows = documents.where("doc_id IS NULL OR doc_id <> 16").collect()
    count = Counter(data[i : i + 200] for data in ((row.text or "").encode() for row in rows) for i in range(len(data) - 199))
    expected = Counter()
    for row in rows:
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if count[data[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        expected[row.doc_id, len(data), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g)] += 1
    found = remove_repeated_passages(documents.where("doc_id IS NULL OR doc_id <> 16")).collect()
    assert Counter((row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept)) for row in found) == expected
    assert remove_repeated_passages(no_documents).count() == 0


def test_smallest_capacity():
    rnd = random.Random(2)
    for _ in range(100):
        sizes = [rnd.randint(0, 9) for _ in range(9)]
        cuts = cut_groups(sizes, 3)
        largest = lambda marks: max(sum(sizes[a:b]) for a, b in zip([0, *marks], [*marks, 9]))
        assert len(cuts) < 3
        assert largest(cuts) == min(largest([a, b]) for a in range(10) for b in range(a, 10))


def test_shards(documents, no_documents):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    rows = assign_shards(documents, size, F.col("text"), shards=3).collect()
    assert len(rows) == documents.count()
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        shards[row["text"] or ""].add(row["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= {0, 1, 2}
    assert all(len(s) == 1 for s in shards.values())
    assert assign_shards(no_documents, size, F.col("text")).count() == 0


def test_columns_named_like_helpers_are_kept(spark):
    names = ["_first", "_part", "_own", "_digest", "_key", "row", "key", "part", "first", "own"]
    rows = [(i, text, *range(10 * i, 10 * i + 10)) for i, text in enumerate(["one text", "one text", "other", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} long" for name in names))
    placed = assign_shards(docs, F.lit(1), F.col("text"), shards=2)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert sorted(placed.select(docs.columns).collect()) == sorted(docs.collect())
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(docs.where("doc_id <> 1").collect())
