"""The columns that jobs over a documents table return, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from sessionflow.llm.decontamination import document_contamination
from sessionflow.llm.licenses import PHRASES, document_licenses
from sessionflow.llm.line_runs import document_line_runs
from sessionflow.llm.near_duplicates import document_near_duplicates
from sessionflow.llm.packing import pack_documents
from sessionflow.llm.personal_data import document_personal_data
from sessionflow.llm.quality_outliers import document_quality
from sessionflow.llm.secrets import document_secrets
from sessionflow.llm.shards import shard_documents
from tests.llm.test_text_measures import overlap, personal_data, plain_words, statistics

# Made-up texts with addresses and numbers that belong to nobody.
TEXTS = {1: "write to a.b@mail.example or 10.0.0.255", 2: None, 3: "", 4: "é card 4111 1111 1111 1111, call +12 (345) 678-90", 5: "write to a.b@mail.example or 10.0.0.255"}

PASSAGE = " ".join(f"word{i}" for i in range(60))

# Made-up texts with licenses, credentials that open nothing, benchmark text and a passage that repeats.
MARKED = {
    10: "é Under the MIT License, or CC-BY-NC.\nApache License, Version 2.0; under the MIT license",
    11: "PassWord = 'abcd1234' secret:short " + "0123456789abcdef" * 2 + " AKIA" + "Q" * 12 + " AKIAQ token:" + "z" * 8,
    12: f"first\n{PASSAGE}\nlast",
    13: f"{PASSAGE}\nother",
    14: " ".join(f"Item{i}" for i in range(13)) + " x" * 247,
    15: " ".join(f"Item{i}" for i in range(13)) + " x" * 248,
    16: "two words",
    17: None,
    18: "",
    19: "a b c " * 30,
}
BENCHMARK = [(2, " ".join(f"item{i}" for i in range(14))), (10, " ".join(f"item{i}" for i in range(13))), (3, "Two words!"), (4, ""), (None, "a b c"), (5, None)]


@pytest.fixture(scope="module")
def marked(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("marked")
    spark.createDataFrame([(i, t, "en", "s") for i, t in MARKED.items()], "doc_id long, text string, lang string, source string").write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_columns(spark, marked):
    rows = document_quality(spark, marked).collect()
    assert sorted(r.doc_id for r in rows) == sorted(MARKED)
    for r in rows:
        n_words, *others, again = statistics(MARKED[r.doc_id])
        failed = n_words < 50 or 100 * again > 50 * n_words
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (n_words, *others, again, failed)
        assert r.kept in (True, False) and not (failed and r.kept)


def test_contamination_columns(spark, marked):
    for r in document_contamination(spark, marked).collect():
        n_words, n_hit, ids = overlap(MARKED[r.doc_id], [(i, t or "") for i, t in BENCHMARK])
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n_words, n_hit, len(ids), sha256(",".join(ids)))
        # 13 of 260 words are exactly a twentieth, 13 of 261 are less.
        assert r.contaminated == (r.doc_id in (14, 16))


def test_license_columns(spark, marked):
    for r in document_licenses(spark, marked).collect():
        w = plain_words(MARKED[r.doc_id])
        places = [(i, label) for i in range(len(w)) for p, label in PHRASES.items() if w[i : i + len(p.split())] == p.split()]
        starts, base = [i for i, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        labels = r.labels.split(",") if r.labels else []
        assert r.base_labels == ",".join(sorted(base)) and labels == sorted(set(labels)) and base <= set(labels) and 0 <= r.score <= 1


def test_secret_columns(spark, marked):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for r in document_secrets(spark, marked).collect():
        text = MARKED[r.doc_id] or ""
        found = [
            [("assign", m) for m in re.finditer(assign, text) if len(m[1]) >= 8],
            [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        ]
        base = [f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted((x for kind in found for x in kind), key=lambda x: x[1].start())]
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (*map(len, found), sha256(",".join(base)))
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_later_copy_of_a_passage_goes(spark, marked):
    left = {r.doc_id: r.text for r in document_line_runs(spark, marked).collect()}
    assert left == MARKED | {13: "other"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, t, "en", None) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string").write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_personal_data_columns(spark, folder):
    for r in document_personal_data(spark, folder).collect():
        spans = personal_data(TEXTS[r.doc_id])
        kinds = [kind for _, kind, _ in spans]
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert tuple(r) == (r.doc_id, *(kinds.count(k) for k in ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest(), listed)


def test_shard_columns(spark, folder):
    rows = shard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in TEXTS.items()}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert 0 <= shard < 8 and slots == list(range(len(slots)))


def test_near_duplicate_columns(spark, folder):
    words = {i: (t or "").lower().split() for i, t in TEXTS.items()}
    shingles = {i: len({tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))}) if w else 0 for i, w in words.items()}
    found = sorted(map(tuple, document_near_duplicates(spark, folder).collect()))
    assert found == [(i, n, 1 if i == 5 else i, i != 5) for i, n in shingles.items()]


def test_packing_columns(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(spark, folder).collect()
    for i, text in TEXTS.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        for r in pieces:
            data = b"".join(x.to_bytes(4, "little") for x in ids[r.start : r.start + r.length])
            assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(data), len(ids))
