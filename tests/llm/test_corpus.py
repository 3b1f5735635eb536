"""Deduplication, sharding, packing and page language against brute force and round trips."""

from __future__ import annotations

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import near_dedup, run
from sessionflow.llm import near_duplicates as N
from sessionflow.llm.line_runs import remove_repeated_runs
from sessionflow.llm.packing import Packer, WordEncoder, pack, pack_batches
from sessionflow.llm.page_language import table_page_languages
from sessionflow.llm.shards import draw_without_replacement, matrix_line, shuffle_into_shards


def repeated_runs(docs, least):
    """Lines with words that lie in a later copy of any run of ``least`` words, by brute force."""
    seen, gone = {}, defaultdict(set)
    for i, text in docs:
        lines = [x for x in (text or "").split("\n") if x.split()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= least:
                    j, at = seen.setdefault(tuple(lines[a:b]), (i, a))
                    if (j, at) != (i, a):
                        gone[i] |= set(range(max(a, at + b - a) if j == i else a, b))
    return {i: len(gone[i]) for i, _ in docs}


def test_line_runs(make_docs, rng):
    lines = ["a a a", "b b", "c c c c c", "d", "", "e e e e e e e e e e", "f f f", "  "]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14)))) for i in range(50)] + [(90, None)]
    for least in (4, 12):
        found = remove_repeated_runs(make_docs(docs), least).collect()
        assert {r.doc_id: r.removed_lines for r in found} == repeated_runs(docs, least)
    texts = {r.doc_id: r.text for r in remove_repeated_runs(make_docs([(1, "x x\n\ny y y\nz"), (2, "q\ny y y\n"), (2, None)]), 3).collect() if r.text}
    assert texts == {1: "x x\n\ny y y\nz", 2: "q\n"}


@pytest.mark.parametrize("small", [N.SMALL_BAND, 1])
def test_near_duplicates(make_docs, rng, monkeypatch, small):
    monkeypatch.setattr(N, "SMALL_BAND", small)
    monkeypatch.setattr(N, "BLOCK_MEMBERS", 3)
    bases = [[str(rng.randint(0, 9999)) for _ in range(60)] for _ in range(6)]
    docs = [(1000, None), (1001, " "), (1002, "Same few"), (1003, "same  FEW")]
    for i in range(70):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            text[rng.randint(0, 59)] = "new"
        docs.append((i, " ".join(text)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, t in docs for w in [(t or "").lower().split()]}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    found = N.near_duplicates(make_docs(docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_training_data_loses_copies_from_80_percent(spark, make_docs):
    words = [f"w{i}" for i in range(60)]
    # One new word leaves 51 of 61 shingles in common, two leave 46 of 66.
    one, two = [*words[:30], "new", *words[31:]], [*words[:20], "new", *words[21:40], "new", *words[41:]]
    docs = make_docs([(i, " ".join(w)) for i, w in enumerate([words, one, two])])
    assert sorted(r.doc_id for r in near_dedup(spark, docs, "").collect()) == [0, 2]


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, i) for i in range(50, 60)], "a long, b long")
    names = {r.node: r.component for r in N.connected_components(links).collect()}
    assert len({names[i] for i in range(41)}) == 1 and len({names[i] for i in (*range(50, 60), 100)}) == 1
    assert len(set(names.values())) == 2


def test_shards_have_exact_sizes(make_docs):
    docs = make_docs([(i % 50, None if i % 7 else "t") for i in range(101)])
    rows = shuffle_into_shards(docs, 4, seed=3, block_rows=10).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [25, 25, 25, 26]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sorted(r.doc_id for r in rows) == sorted(i % 50 for i in range(101))
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_communication_matrix():
    ends, sizes = np.cumsum([7, 0, 12, 30, 1]), np.array([20, 20, 10])
    lines = np.array([[matrix_line(p, ends, sizes, seed) for p in range(5)] for seed in range(300)])
    assert (lines.sum(axis=2) == [7, 0, 12, 30, 1]).all() and (lines.sum(axis=1) == sizes).all()
    assert abs(lines[:, 3, 0].mean() - 12) < 0.5  # 30 of 50 rows, times 20
    drawn = draw_without_replacement(np.random.default_rng(1), np.full(30, 10**8), 10**9)
    assert drawn.sum() == 10**9 and (drawn <= 10**8).all()


def test_packing_is_an_exact_round_trip(make_docs, rng):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = [(i, " ".join(rng.choice(["Über", "don't", "cat.", "x1y!", "日本", "\n"]) for _ in range(rng.randint(0, 400)))) for i in range(60)] + [(90, None), (91, "z" * 5000)]
    pieces = pack(make_docs(docs).coalesce(1), path, 256).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        of_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in docs:
        assert sum((x for _, x in sorted(of_doc[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    lengths = []
    for parts in of_sequence.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        lengths.append(sum(n for _, n in parts))
    assert max(lengths) <= 256
    assert sum(0 if n & (n - 1) == 0 else 256 - n for n in lengths) < 0.15 * sum(lengths)


def test_packing_holds_little_memory_at_once(rng):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenize, asked = encoder.tokenizer.encode_batch_fast, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.append(len(texts))
            return tokenize(texts, **options)

    encoder.tokenizer = Counting()
    texts = [" ".join(f"{rng.randrange(50_000):x}" for _ in range(700)) for _ in range(2000)]  # made-up words, 7 MB
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        tokens = sum(sum(x["length"].to_pylist()) for x in pack_batches([batch], encoder, Packer(4096, 0)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens > 2000 * 700 and max(asked) <= 4096
    assert peak < 60 << 20


def test_page_language_on_pages_not_learned_from(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").selectExpr("page_id", "regexp_extract(url, '/(en|de|fr|es)/', 1) as truth").where("truth <> ''")
    found = table_page_languages(spark, f"{data_dir}/sf0.001").join(pages, "page_id").collect()
    assert len(found) > 20 and sum(r.lang == r.truth for r in found) >= 0.95 * len(found)


def test_whole_pipeline(spark, data_dir, tmp_path):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "en", None), (-2, "", None, "web"), (None, "a b c", None, None)], "doc_id long, text string, lang string, source string")
    docs = documents.limit(60).unionByName(odd, allowMissingColumns=True)
    docs.union(documents.limit(60)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = run(spark, str(tmp_path)).collect()
    assert len({(r.doc_id, r.start) for r in pieces}) == len(pieces) > 20
    lengths = defaultdict(int)
    for r in pieces:
        lengths[r.doc_id, r.doc_tokens] += r.length
    assert all(tokens == length for (_, tokens), length in lengths.items())
    assert {r.doc_id for r in pieces} <= {r.doc_id for r in documents.collect()}
    empty = tmp_path / "empty"
    docs.limit(0).write.parquet(str(empty / "documents.parquet"))
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(str(empty / "benchmark.parquet"))
    assert run(spark, str(empty)).count() == 0
