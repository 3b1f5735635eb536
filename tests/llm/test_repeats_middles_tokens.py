"""Periodic runs, fill-in-the-middle and byte-level BPE against brute force, round trips and the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from sessionflow.llm import byte_pairs as B
from sessionflow.llm import fill_in_middle as M
from sessionflow.llm import periodic_runs as P
from sessionflow.llm import words as W

ODD_TEXTS = [None, "", " \n\t ", "one", "é中😀 <P> a", "x y " * 40, "a" * 3000, "same row"]


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def runs_by_search(words, least=24, times=3):
    """Start, length and smallest period of each run, by trying every period at every place."""
    found = {}
    for period in range(len(words) // times, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, times * period):
                found[start, end + period - start] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(rng):
    parts = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice(rng.choice(["ab", "abcdefgh"])) for _ in range(rng.randint(1, 20))]
        parts += (unit * rng.randint(1, 30))[: rng.randint(1, 90)]
    return parts


def test_runs_are_those_found_by_search(rng):
    for _ in range(40):
        texts = [periodic_words(rng) for _ in range(8)]
        words = W.split_words(pa.array([" ".join(t) for t in texts]), W.SPACED)
        found = [[] for _ in texts]
        for start, length, period in P.block_runs(words).tolist():
            i = words.row[start]
            found[i].append((start - words.first[i], length, period))
        assert found == [runs_by_search(t) for t in texts]


def test_run_summary(make_docs, rng):
    texts = ODD_TEXTS + ["same row"] + [" ".join(periodic_words(rng)) for _ in range(30)]
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_search(words)
        repeats = {k for start, length, period in runs for k in range(start + period, start + length)}
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in sorted(runs, key=lambda r: (r[0], r[2])))
        kept = " ".join(w for k, w in enumerate(words) if k not in repeats)
        expected.append((i, len(runs), *(most or (None,) * 3), most and 1000 * most[1] // most[2], sha(listed), sha(kept)))
    found = P.run_summary(make_docs(list(enumerate(texts))))
    assert sorted(map(tuple, found.collect())) == expected
    assert found.columns[2:6] == ["start", "length", "period", "exponent_milli"]
    assert P.run_summary(make_docs([])).count() == 0


def test_long_text_full_of_runs_takes_seconds():
    words = W.split_words(pa.array([("a " * 50 + "b ") * 5000]), W.SPACED)
    began = time.time()
    runs = P.block_runs(words)
    assert time.time() - began < 20
    assert len(runs) == 5001 and runs[1].tolist() == [0, 255000, 51]


@pytest.mark.parametrize("units", [M.PIECE_UNITS, 3])
def test_middles_round_trip(make_docs, rng, monkeypatch, units):
    monkeypatch.setattr(M, "PIECE_UNITS", units)
    texts = ODD_TEXTS + ["same row"] + ["".join(rng.choice(["word", " ", ".", "é", "\n", "7"]) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    docs = make_docs(list(enumerate(texts)))
    forms = set()
    pieces = M.fill_in_middle(docs)
    outputs = {}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.position)):
        assert r.position == len(outputs.get(r.doc_id, b""))
        outputs[r.doc_id] = outputs.get(r.doc_id, b"") + r.piece
    for r in M.digests(M.restore(pieces)).collect():
        text, output = texts[r.doc_id] or "", outputs[r.doc_id].decode()
        forms.add(r.form)
        assert (r.restored_sha256, r.output_sha256, r.n) == (sha(text), sha(output), len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text)))
        if r.form == "plain":
            assert output == text and r.prefix_chars is None
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            parts = [f"<P>{text[:a]}", f"<S>{text[b:]}"]
            assert output == "".join(parts if r.form == "psm" else parts[::-1]) + f"<M>{text[a:b]}"
    assert forms == {"plain", "psm", "spm"} and len(outputs) == len(texts)
    assert M.fill_in_middle(make_docs([])).count() == 0


def test_equal_rows_keep_their_own_pieces(make_docs):
    docs = make_docs([(1, "two equal rows")] * 3 + [(2, None)] * 2)
    assert M.digests(M.restore(M.fill_in_middle(docs))).count() == 5


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_are_those_of_the_library(make_docs, rng, ranks_path):
    import tiktoken

    library = tiktoken.Encoding("library", pat_str=B.PATTERN, mergeable_ranks=B.read_ranks(ranks_path), special_tokens={})
    alphabet = "aaabeinrst  \n\t's\x1c\x85é中1=-😀"
    texts = ODD_TEXTS + ["<|endoftext|>", "same row"] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 300))) for _ in range(200)]
    found = B.decode(B.encode(make_docs(list(enumerate(texts))), ranks_path), ranks_path).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.decoded == text.encode()
    assert B.encode(make_docs([]), ranks_path).count() == 0


def test_one_long_piece_takes_seconds(ranks_path):
    began = time.time()
    ids = B.join_pairs(b"ab" * 200000, B.read_ranks(ranks_path))
    assert time.time() - began < 20 and ids == [397] * 200000


def test_token_digests(spark, ranks_path, tmp_path):
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in B.document_tokens(spark, str(tmp_path), ranks_path).collect()}
    ids = np.array(B.join_pairs(b"some", B.read_ranks(ranks_path)) + B.join_pairs(b" text", B.read_ranks(ranks_path)), "<u4")
    assert tuple(found[1]) == (1, len(ids), sha(ids.tobytes()), sha("some text"))
    assert tuple(found[2]) == (2, 0, sha(""), sha(""))
