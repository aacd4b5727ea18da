"""Packing, training order, separator scan and BPE against the tokenizers themselves."""

import random
import subprocess
import sys
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm.byte_bpe import PATTERN, TextEncoder, Transducer, Utf8Stream, decode_documents, encode_documents, read_ranks
from ledgerline.llm.packing import closest_fill, pack_documents
from ledgerline.llm.separator_scan import count_document_tokens
from ledgerline.llm.training_order import feistel_slots, read_sequences, write_training_order


@pytest.fixture(scope="module")
def word_ids(tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_closest_fill_is_the_best_subset():
    rnd = random.Random(3)
    for _ in range(200):
        counts = {rnd.randint(1, 20): rnd.randint(1, 3) for _ in range(5)}
        room = rnd.randint(1, 60)
        chosen = closest_fill(sorted(counts), counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        sums = [sum(length * n for length, n in zip(counts, ns)) for ns in product(*(range(c + 1) for c in counts.values()))]
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packing_holds_every_token_once(documents, no_documents, tokenizers, word_ids):
    rows = pack_documents(documents, f"{tokenizers}/word_bpe_49k.json", capacity=256).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        windows[row.sequence_id].append(row)
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens))
    for window in windows.values():
        window.sort(key=lambda row: row.offset)
        assert [row.offset for row in window] == np.cumsum([0, *(row.length for row in window)]).tolist()[:-1]
        assert sum(row.length for row in window) <= 256
    for row in documents.collect():
        ids = word_ids(row.text) + [2]
        copies = 2 if row.doc_id == 0 else 1
        found = sorted(pieces[row.doc_id])
        assert sum(len(part) for _, part, _ in found) == copies * len(ids)
        assert all(part == ids[start : start + len(part)] and tokens == len(ids) for start, part, tokens in found)
    assert len(windows) < 1.1 * sum(row.length for row in rows) / 256 + 4
    assert pack_documents(no_documents, f"{tokenizers}/word_bpe_49k.json").count() == 0


def test_feistel_slots_are_a_permutation():
    for total in (1, 2, 3, 100, 1025):
        slots = feistel_slots(np.arange(total), total, key=5)
        assert sorted(slots.tolist()) == list(range(total))
    assert feistel_slots(np.arange(100), 100, 5).tolist() != feistel_slots(np.arange(100), 100, 6).tolist()


def test_training_order_can_be_read_back(documents, no_documents, tokenizers, word_ids, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    index = write_training_order(documents, path, str(tmp_path / "full"), length=128, shard_sequences=50)
    rows = index.orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(len(rows)))
    tokens = 0
    for row in rows:
        assert row.shard == row.slot // 50 and row.byte_offset == row.slot % 50 * 256
        ids = read_sequences(row.path, row.slot % 50, 1, length=128)
        assert zlib.crc32(ids.tobytes()) == row.ids_crc32
        tokens += (ids != 49407).sum()
    assert tokens == sum(len(word_ids(row.text)) for row in documents.collect())
    assert {row.doc_id for row in documents.collect()} == {i for row in rows for i in row.documents}
    assert write_training_order(no_documents, path, str(tmp_path / "empty")).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_separator_scan_stitches_blocks(spark, tmp_path, block):
    files = {"a": [5, 5, 9, 9, 7, 9], "b": [9], "c": [1, 2, 3, 4], "d": [], "e": [9, 1, 9, 2]}
    expected = {
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, True), ("b", 0, 0, 0, True), ("c", 0, 0, 4, False),
        ("e", 0, 0, 0, True), ("e", 1, 1, 1, True), ("e", 2, 3, 1, False),
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    listed = spark.createDataFrame([(str(tmp_path / name), len(ids)) for name, ids in files.items()], "path string, tokens long")
    rows = count_document_tokens(listed, separator=9, block_tokens=block).collect()
    assert {(row.path[-1], row.document, row.start, row.n_tokens, row.ended) for row in rows} == expected
    assert len(rows) == len(expected)


def test_bpe_equals_the_library_and_decodes(documents, no_documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    encoded = encode_documents(documents, path)
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
    for row in decode_documents(encoded, path).collect():
        assert row.text == texts[row.doc_id]
    assert decode_documents(encode_documents(no_documents, path), path).count() == 0


def test_transducer_on_random_bytes(tokenizers):
    ranks = read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    transducer, rnd = Transducer(ranks), random.Random(7)
    for _ in range(500):
        text = "".join(rnd.choice("aeinorst theing!  ") for _ in range(rnd.randint(1, 30)))
        assert transducer.encode(text.encode()) == library.encode_ordinary(text)


def test_bpe_takes_any_white_space(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rnd = random.Random(5)
    texts = ["".join(rnd.choices([" ", " the", "a", "'s", "1", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "é.", "x "], k=rnd.randint(0, 9))) for _ in range(3000)]
    found = TextEncoder(path).encode_all(pa.array([*texts, None])[1:]).to_pylist()
    assert found == [*map(library.encode_ordinary, texts[1:]), []]


def test_new_words_take_few_steps(tokenizers):
    """The words are made up for the test; function calls stand for time, since they do not depend on the machine."""
    transducer, rnd = Transducer(read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")), random.Random(7)
    words = ["".join(rnd.choices(["th", "en", "tion", "er", "ing", "sh", "ou"], k=8)).encode() for _ in range(11_000)]
    for word in words[:10_000]:
        transducer.encode(word)
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event == "call" else None)
    for word in words[10_000:]:
        transducer.encode(word)
    sys.setprofile(None)
    assert len(calls) < 2_000


def test_bpe_memory_is_bounded_on_new_words(tokenizers):
    """The words are made up for the test; a process of its own shows how much memory they take."""
    code = f"""
import random, resource
from ledgerline.llm.byte_bpe import TextEncoder
encoder, rnd = TextEncoder("{tokenizers}/byte_bpe_50k.tiktoken"), random.Random(7)
used = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
before = used()
for _ in range(250):
    encoder.encode(" ".join("".join(rnd.choices("aeinorsthlmd", k=9)) for _ in range(1000)))
print(used() - before)
"""
    grown = int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout)
    assert grown < 140


def test_utf8_stream_takes_any_cut():
    text = "aé中😀b"
    for size in range(1, 5):
        stream, data = Utf8Stream(), text.encode()
        assert "".join(stream.feed(data[i : i + size]) for i in range(0, len(data), size)) + stream.close() == text
    stream = Utf8Stream()
    assert stream.feed("é".encode()[:1]) == "" and stream.close() == "�"
