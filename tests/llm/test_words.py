"""SentencePiece encoding, spelling variants and periodic runs against plain versions of the same rules."""

import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.jobs import periodic_run_digests
from ledgerline.llm.periodic_runs import collapse, find_periodic_runs, find_runs
from ledgerline.llm.piece_bpe import TextEncoder, decode_documents, encode_documents
from ledgerline.llm.spelling_variants import LETTERS, count_words, group_variants, near_pairs


def test_pieces_equal_the_library_and_decode(documents, no_documents, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_documents(documents, path)
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    rows = encoded.collect()
    assert len(rows) == documents.count()
    assert all(row.ids == library.encode(texts[row.doc_id], add_eos=True) for row in rows)
    assert all(row.text == texts[row.doc_id] for row in decode_documents(encoded, path).collect())
    assert decode_documents(encode_documents(no_documents, path), path).count() == 0


def test_pieces_of_random_texts(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library, encoder, rnd = SentencePieceProcessor(model_file=path), TextEncoder(path), random.Random(3)
    letters = ["ab ", "the ing on", "▁ \n\tx\0", "é中😀²", "     a", "0123 .", "eratnsoi"]
    texts = ["".join(rnd.choices(rnd.choice(letters), k=rnd.randint(0, 150))) for _ in range(3000)]
    texts += [" " * n + end for n in range(130) for end in ("", "the")] + ["</s> <0x41>", "x" * 20_000, " " * 5000 + "a"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_eos=True)
    for _ in range(2000):  # any ids, also bytes that are not UTF-8
        ids = [rnd.choice((rnd.randrange(32_000), rnd.randrange(3, 259))) for _ in range(12)]
        assert encoder.model.decode(ids) == library.decode(ids)


def plain_runs(words):
    """Every start is tried with every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        for start in range(len(words) - period):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            shorter = any(run[k:] == run[:-k] for k in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
    return sorted(found)


def test_runs_equal_a_plain_search():
    rnd, number = random.Random(5), 0
    for _ in range(1500):
        words = []
        for _ in range(rnd.randint(0, 5)):
            block = rnd.choices(range(rnd.randint(1, 3)), k=rnd.randint(1, 6))
            words += (block * rnd.randint(1, 7))[: rnd.randint(1, 40)]
        runs = find_runs(np.array([*words, 9]))
        assert runs == plain_runs(words)
        number += len(runs)
    assert number > 1000


def test_runs_of_documents(documents, no_documents):
    found = {row.doc_id: row for row in find_periodic_runs(documents).collect()}
    for row in documents.collect():
        words = (row.text or "").encode().split()
        runs = [tuple(run) for run in found[row.doc_id].runs]
        if len(words) < 2000:
            assert runs == plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        rest = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        assert found[row.doc_id].collapsed.encode() == rest == collapse(words, runs)
    assert find_periodic_runs(no_documents).count() == 0


def test_run_with_most_periods(spark):
    texts = [(1, "a b " * 4 + "x " + "c d " * 4 + "y c c c c c"), (2, "a b"), (3, None)]
    rows = {row.doc_id: row for row in periodic_run_digests(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1][1:6] == (2, 0, 8, 2, 4000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_pairs_equal_a_plain_search():
    rnd = random.Random(8)
    for _ in range(600):
        words = sorted({"".join(rnd.choices("abé"[: rnd.randint(2, 3)], k=rnd.randint(1, 8))) for _ in range(40)})
        assert set(near_pairs(words)) == {(i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j])}


def test_variants_lead_to_their_root(spark, documents, no_documents):
    rnd = random.Random(2)
    counts = {"".join(rnd.choices("abc", k=rnd.randint(6, 8))): rnd.choice((1, 5, 7, 30, 200, 1000)) for _ in range(900)}
    rows = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)).collect()
    words = {word: n for word, n in counts.items() if n >= 5}
    forms = {}
    for word, n in words.items():
        near = sorted((other for other in words if one_edit(word, other)), key=lambda other: (-words[other], other))
        forms[word] = (near[0] if near and words[near[0]] >= 5 * n else None, len(near))
    assert len(rows) == len(words)
    chains = set()
    for row in rows:
        root, steps = row.word, 0
        while forms[root][0]:
            root, steps = forms[root][0], steps + 1
        chains.add(steps)
        assert (row.form, row.root, row.n, row.n_near) == (forms[row.word][0], root, words[row.word], forms[row.word][1])
        assert row.form_n == words.get(row.form)
    assert max(chains) > 1

    expected = Counter(word for row in documents.collect() for word in LETTERS.findall((row.text or "").lower()))
    assert {row.word: row.n for row in count_words(documents).collect()} == {word: n for word, n in expected.items() if len(word) >= 6}
    assert group_variants(count_words(no_documents)).count() == 0
