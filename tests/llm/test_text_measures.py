"""Word counts, licenses, benchmark overlap, secrets and personal data against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from sessionflow.llm import decontamination as D
from sessionflow.llm.licenses import NAMES, PHRASES, license_notices, notice_finder, resolve, spellings
from sessionflow.llm.personal_data import find_personal_data
from sessionflow.llm.quality_outliers import measured, quality_filter
from sessionflow.llm.secrets import RULES, find_secrets, trigram_query
from sessionflow.llm.text_statistics import text_statistics

ODD = ["", None, "a", "a b", " a b c a b c ", "é  ü\x00 x\x0b", "x\nx\n\nx\n \n ", "😀 #$ |\n😀 #$ |", "w " * 30_000]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def statistics(text):
    text = text or ""
    w, lines = words(text), [x for x in text.split("\n") if words(x)]
    triples = Counter(zip(w, w[1:], w[2:]))
    again = {i + k for i in range(len(w) - 2) if triples[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return [len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)]


def test_text_statistics():
    assert [list(x.values()) for x in text_statistics(pa.array(ODD)).to_pylist()] == [statistics(x) for x in ODD]


def test_outliers_go_and_ordinary_texts_stay(make_docs, rng):
    # Made-up prose, and three texts of symbols among it.
    prose = [(i, " ".join(rng.choice("abcdefghij") * rng.randint(2, 8) + str(rng.randint(0, 999)) for _ in range(80))) for i in range(200)]
    symbols = [(1000 + i, " ".join(f"{rng.randint(0, 10**6)}###" for _ in range(80))) for i in range(3)]
    kept = quality_filter(make_docs([*prose, *symbols, (2000, None), (2001, "short"), *prose[:2]]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(200), 0, 1])
    assert quality_filter(make_docs([(1, None)]).limit(0)).count() == 0
    assert measured(make_docs([(1, "a b")]), ["doc_id"]).first().statistics.n_words == 2


def test_a_small_unusual_source_is_judged_by_itself(make_docs, rng):
    # Made-up prose from six small sources, texts full of symbols from another, and one such text among the prose.
    def text(end):
        return " ".join(rng.choice("abcdefghij") * rng.randint(2, 8) + str(rng.randint(0, 999)) + end * (rng.random() < 0.4) for _ in range(80))

    docs = make_docs([(i, text("#" if i >= 540 else "")) for i in range(621)])
    docs = docs.withColumn("source", F.expr("case when doc_id = 620 then 's0' when doc_id >= 540 then 'code' else concat('s', doc_id % 6) end"))
    assert sorted(r.doc_id for r in quality_filter(docs).collect()) == list(range(620))


def test_licenses():
    texts = [*ODD, "Under the MIT license", "CC-BY-NC", "cc by ncx", "license. Apache License, Version 2.0", "é under\nthe mit license é"]
    for text, found in zip(texts, notice_finder()(pa.array(texts)).to_pylist()):
        w = plain_words(text)
        places = [(i, label) for i in range(len(w)) for p, label in PHRASES.items() if w[i : i + len(p.split())] == p.split()]
        assert (found["n_words"], found["n_base"], found["first_word"]) == (len(w), len(places), places[0][0] if places else None)
        assert found["base_labels"] == sorted({x for _, x in places})
    assert resolve([(1, 0, 9), (0, 2, 5), (1, 2, 5), (1, 4, 12)]) == [(0, 2, 5), (1, 0, 9), (1, 4, 12)]


def test_longer_license_name_wins(make_docs):
    docs = make_docs([(1, "SPDX-License-Identifier: BSD-3-Clause"), (2, "Released under the CC-BY-NC-SA 4.0 license"), (3, "mit dem")])
    assert {r.doc_id: r.notice.labels for r in license_notices(docs, ["doc_id"]).collect()} == {1: ["bsd-3"], 2: ["cc-by-nc", "cc-by-nc-sa"], 3: []}


def test_every_spelling_of_a_license_is_found():
    def example(spelling, whole):
        text = re.sub(r"\(\?:([^|)]*)[^)]*\)(\??)", lambda m: m[1] if whole or not m[2] else "", spelling)
        text = re.sub(r"\[(\d).*?\]", r"\1", text.replace("[cs]", "s")).replace(r"\w+", "ative").replace(r"\d", "1")
        return re.sub(r"(.)\?", r"\1" if whole else "", text)

    named = [(label, example(x, whole)) for label, names in NAMES for x in spellings(names) for whole in (True, False)]
    found = notice_finder()(pa.array([f"Licensed under the {text}" for _, text in named])).to_pylist()
    assert [x for x, notice in zip(named, found) if x[0] not in notice["labels"]] == []


def test_license_headers():
    gnu = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or any later version. You should have received a copy of the GNU {}."
    names = [("General Public License", "3", "gpl-3"), ("Lesser General Public License", "2.1", "lgpl-2"), ("Affero General Public License", "3", "agpl-3")]
    texts = {gnu.format(name, version, name): [label] for name, version, label in names} | {
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation": ["gpl-2"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
        "released under the GNU General Public License v3": ["gpl-3"],
        "Released under the Unlicense": ["unlicense"],
        "See the GNU General Public License.": ["gpl"],
        "the Artistic License 2.0": ["artistic-2"],
        "an artistic 2 and a gpl": [],
    }
    assert [x["labels"] for x in notice_finder()(pa.array(list(texts))).to_pylist()] == list(texts.values())


def overlap(text, items, window=13):
    w, hit, ids = plain_words(text), set(), set()
    for item, t in items:
        i = plain_words(t)
        n = min(window, len(i))
        for k in range(len(i) - n + 1 if n else 0):
            for at in range(len(w) - n + 1):
                if item is not None and w[at : at + n] == i[k : k + n]:
                    hit |= set(range(at, at + n))
                    ids.add(str(item))
    return len(w), len(hit), sorted(ids)


def test_benchmark_overlap(spark, make_docs, rng):
    def text(n):
        return " ".join(rng.choice("abc") for _ in range(n))

    docs = [(i, text(rng.choice([0, 1, 2, 5, 20, 40]))) for i in range(40)] + [(90, None), (91, "")]
    items = [(i % 5 or None, text(rng.choice([0, 1, 3, 14, 16]))) for i in range(9)] + [(50, "a b x")]
    for some in (items, [x for x in items if len(x[1]) > 12], []):
        benchmark = spark.createDataFrame(some, "item_id long, text string")
        for size in (1 << 20, 20):  # in one pass, and in many
            found = D.benchmark_overlap(make_docs(docs), benchmark, ["doc_id"], benchmark_bytes=size).collect()
            assert {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap.item_ids) for r in found} == {i: overlap(t, some) for i, t in docs}


def test_longest_match_has_its_place(spark, make_docs):
    item = " ".join(f"w{i}" for i in range(30))
    docs = make_docs([(1, "x y " + " ".join(f"w{i}" for i in range(5, 25)) + " z"), (2, "clean")])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = D.benchmark_overlap(docs, benchmark, ["doc_id"]).where("doc_id = 1").first().overlap
    assert (found.longest, found.longest_item, found.longest_at, found.hit_from, found.hit_to) == (20, "7", 2, [2], [22])
    assert [r.doc_id for r in D.decontaminate(docs, benchmark).collect()] == [2]


def test_secrets(make_docs):
    # Made-up credentials.
    texts = ["é token = 'abcd1234' AKIA" + "Q" * 16, "PassWord:short", "0123456789abcdef" * 3, "apikey=" + "x" * 8 + " api_key: " + "y" * 9, None, ""]
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in find_secrets(make_docs(enumerate(texts)), ["doc_id"]).collect()}
    assert found == {0: [("assign", 2, 19), ("access", 21, 41)], 1: [], 2: [("hex", 0, 48)], 3: [("assign", 0, 15), ("assign", 16, 34)], 4: [], 5: []}


def test_trigram_queries():
    assert trigram_query(r"[0-9a-f]{32,}") is None
    assert trigram_query(r"ab(?:cd|e)x*FG") == [{b"abc", b"bcd"}, {b"abe"}]
    assert all(trigram_query(r.pattern) for r in RULES if r.kind not in ("hex",))


def personal_data(text):
    found = []
    for order, (kind, pattern) in enumerate({
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), order, kind, m.end()))
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_personal_data(make_docs, rng):
    # Made-up texts from parts of addresses and numbers.
    parts = ["a", "b.c", "@", "@x.y", "_", ".", " ", "-", "1", "22", "255", "256", "4111 1111 1111 1111", "+1", "(2) ", "333", "é", "😀", "0.0.0.0"]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for i in range(500)] + [(900, None), (901, "a@b.c_d@e.f")]
    found = find_personal_data(make_docs(docs)).collect()
    assert {r.doc_id: [tuple(x) for x in r.spans] for r in found} == {i: personal_data(t) for i, t in docs}


def test_context_gives_unseen_identifier_away(make_docs):
    # Made-up addresses, and an identifier of no known form in the same place.
    docs = [(i, f"please write to badge nr{i * 7919 % 1000}@mail.example now") for i in range(20)] + [(99, "please write to badge ab77cd now"), (98, "other k9 here")]
    found = find_personal_data(make_docs(docs)).where(F.size("more") > 0).collect()
    assert [(r.doc_id, [tuple(x) for x in r.more]) for r in found] == [(99, [(22, "context_email", 28)])]


def test_context_gives_identifiers_without_digits_away(make_docs):
    # Made-up addresses, two of them of no known form, and an ordinary word in their place.
    docs = [(i, f"contact: user{i}@mail.example or call and wait") for i in range(40)]
    docs += [(97, "contact: anna@localhost or call"), (98, "contact: anna(at)mail or call"), (99, "contact: and or call")]
    # Mostly ordinary words follow "see", so it gives nothing away.
    docs += [(200 + i, f"see user{i}@site.example") for i in range(5)] + [(300 + i, f"see {w}") for i, w in enumerate(["me", "you", "them", "77"])]
    found = find_personal_data(make_docs(docs)).where(F.size("more") > 0).collect()
    assert {r.doc_id: [tuple(x) for x in r.more] for r in found} == {97: [(9, "context_email", 23)], 98: [(9, "context_email", 21)]}
