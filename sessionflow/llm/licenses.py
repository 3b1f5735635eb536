"""Find license notices with ordered signature rules.

Texts are compared as lower-case words with one space between them, so that
punctuation and line breaks don't matter. One pass of a keyword automaton over
a block of documents tells which rules can match in which documents; only
those rules' expressions run there. Detections are then taken in order of
priority and length, and one that lies within another already taken is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import words as W
from sessionflow.llm.annotate import annotate, struct_array
from sessionflow.sources.tables import load_table

#: Phrases that always count, wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label and expression for the license's names. Groups in it don't hold others.
NAMES = [
    ("0bsd", r"0bsd|zero clause bsd"),
    ("afl-3", r"afl 3(?: 0)?|academic free license(?: v| version)? ?3(?: 0)?"),
    ("agpl", r"(?:gnu )?agpl|(?:gnu )?affero general public license"),
    ("agpl-3", r"agpl ?v?3(?: 0)?(?: only| or later)?|(?:gnu )?affero general public license(?: v| version)? ?3"),
    ("apache-1", r"apache(?: software)? license(?: version| v)? ?1 [01]|apache(?: software)?(?: version| v)? ?1 [01]"),
    ("apache-2", r"apache(?: software)? license(?: version| v)? ?2(?: 0)?|apache(?: software)?(?: version| v)? ?2(?: 0)?"),
    ("artistic-2", r"artistic license(?: version| v)? ?2(?: 0)?|artistic(?: version| v)? ?2(?: 0)?"),
    ("beerware", r"beerware|beer ware"),
    ("bsd-2", r"bsd 2(?: clause)?|2 clause bsd|simplified bsd|freebsd"),
    ("bsd-3", r"bsd 3(?: clause)?|3 clause bsd|new bsd|modified bsd"),
    ("bsd-4", r"bsd 4(?: clause)?|4 clause bsd|original bsd"),
    ("bsl-1", r"bsl 1 0|boost software license(?: version)?(?: 1 0)?"),
    ("busl", r"busl 1 1|business source license(?: 1 1)?"),
    ("cc-by", r"cc by(?: [1-4] 0)?(?: international| unported)?|creative commons attribution(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-nc", r"cc by nc(?: [1-4] 0)?(?: international| unported)?|creative commons attribution non ?commercial(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-nc-nd", r"cc by nc nd(?: [1-4] 0)?(?: international| unported)?|creative commons attribution non ?commercial no ?deriv\w+(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-nc-sa", r"cc by nc sa(?: [1-4] 0)?(?: international| unported)?|creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-nd", r"cc by nd(?: [1-4] 0)?(?: international| unported)?|creative commons attribution no ?deriv\w+(?: [1-4] 0)?(?: international| unported)?"),
    ("cc-by-sa", r"cc by sa(?: [1-4] 0)?(?: international| unported)?|creative commons attribution share ?alike(?: [1-4] 0)?(?: international| unported)?"),
    ("cc0", r"cc0(?: 1 0)?|creative commons zero"),
    ("cddl-1", r"cddl(?: 1 [01])?|common development and distribution license"),
    ("cecill-2", r"cecill(?: 2 [01])?"),
    ("cpal-1", r"cpal(?: 1 0)?|common public attribution license"),
    ("cpl-1", r"cpl(?: 1 0)?|common public license"),
    ("ecl-2", r"ecl 2 0|educational community license"),
    ("epl-1", r"epl 1 0|eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2", r"epl 2 0|eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("eupl-1", r"eupl(?: 1 [12])?|european union public licen[cs]e"),
    ("fdl-1", r"gfdl(?: 1 [123])?|gnu free documentation license"),
    ("gpl", r"gnu gpl|gnu general public license|gpl"),
    ("gpl-2", r"(?:gnu )?gpl ?v?2(?: 0)?(?: only| or later)?|gnu general public license(?: v| version)? ?2"),
    ("gpl-3", r"(?:gnu )?gpl ?v?3(?: 0)?(?: only| or later)?|gnu general public license(?: v| version)? ?3"),
    ("isc", r"isc"),
    ("lgpl", r"(?:gnu )?lgpl|gnu (?:lesser|library) general public license"),
    ("lgpl-2", r"(?:gnu )?lgpl ?v?2(?: [01])?(?: only| or later)?|gnu (?:lesser|library) general public license(?: v| version)? ?2"),
    ("lgpl-3", r"(?:gnu )?lgpl ?v?3(?: 0)?(?: only| or later)?|gnu lesser general public license(?: v| version)? ?3"),
    ("lppl-1", r"lppl(?: 1 3c?)?|latex project public license"),
    ("mit", r"mit|expat"),
    ("mit-0", r"mit 0|mit no attribution"),
    ("mpl-1", r"mpl 1 1|mozilla public license(?: version| v)? ?1(?: 1)?"),
    ("mpl-2", r"mpl 2 0|mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("ms-pl", r"ms pl|microsoft public license"),
    ("ms-rl", r"ms rl|microsoft reciprocal license"),
    ("ncsa", r"ncsa|university of illinois ncsa open source license"),
    ("odbl-1", r"odbl(?: 1 0)?|open (?:data commons open )?database license"),
    ("ofl-1", r"ofl(?: 1 [01])?|sil open font license"),
    ("openrail", r"(?:creativeml )?open ?rail(?: m)?"),
    ("osl-3", r"osl 3 0|open software license(?: version| v)? ?3"),
    ("php-3", r"php 3 01?|php license"),
    ("postgresql", r"postgresql"),
    ("psf-2", r"psf 2 0|python software foundation license"),
    ("sspl-1", r"sspl(?: 1 0)?|server side public license"),
    ("unicode", r"unicode dfs 20\d\d|unicode license"),
    ("unlicense", r"unlicense"),
    ("upl-1", r"upl 1 0|universal permissive license"),
    ("vim", r"vim"),
    ("w3c", r"w3c"),
    ("wtfpl", r"wtfpl|do what the fuck you want to public license"),
    ("x11", r"x11"),
    ("zlib", r"zlib(?: libpng)?"),
    ("zpl-2", r"zpl 2 [01]|zope public license"),
]

#: Ways to name a license, most certain first: expression, keyword and confidence.
#: ``{closed}`` is a name that says "license", in itself or in a word after it.
FORMS = [
    (r"spdx license identifier (?:{name})", "spdx license identifier", 1.0),
    (r"licen[cs]ed under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: licen[cs]e)?", "ed under", 0.95),
    (r"(?:released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?(?:{closed})", " under ", 0.9),
    (r"licen[cs]e (?:is )?(?:{name})", "licen", 0.7),
    (r"(?:{closed})", "licen", 0.6),
]

#: The GNU licenses by what stands before "public license" in their names, and their versions.
GNU = [("general", "gpl", "23"), ("lesser general", "lgpl", "23"), ("library general", "lgpl", "2"), ("affero general", "agpl", "3")]
GNU_TERMS = r"under the terms(?: and conditions)? of the gnu {name} public license"
GNU_VERSION = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?{version}"

#: Notices with their own wording: label, expression, keyword and confidence.
NOTICES = [
    *((label, GNU_TERMS.format(name=name), f"gnu {name} public license", 0.95) for name, label, _ in GNU),
    *((f"{label}-{v}", GNU_TERMS.format(name=name) + GNU_VERSION.format(version=v), f"gnu {name} public license", 0.95) for name, label, versions in GNU for v in versions),
    *((f"mpl-{v}", rf"subject to the (?:terms of the )?mozilla public license(?: version| v)? ?{v}", "mozilla public license", 0.95) for v in "12"),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted", 0.95),
    ("isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee", "permission to use", 0.95),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use", 0.9),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "free and unencumbered", 0.95),
    # File headers.
    ("apache-2", r"you may not use this file except in compliance with the license", "except in compliance with the license", 0.9),
    ("cddl-1", r"subject to the terms of the common development and distribution license", "common development and distribution", 0.95),
    ("epl-1", r"made available under the terms of the eclipse public license(?: version| v) ?1", "eclipse public license", 0.95),
    ("epl-2", r"made available under the terms of the eclipse public license(?: version| v)? ?2", "eclipse public license", 0.95),
    ("ijg", r"this software is based in part on the work of the independent jpeg group", "independent jpeg group", 0.9),
    ("cecill-2", r"governed by the cecill(?: [abc])? license", "governed by the cecill", 0.95),
    # Titles of the GNU licenses, with their dates.
    ("gpl-2", r"gnu general public license version 2 june 1991", "version 2 june 1991", 0.95),
    ("gpl-3", r"gnu general public license version 3 29 june 2007", "version 3 29 june 2007", 0.95),
    ("lgpl-2", r"gnu lesser general public license version 2 1 february 1999", "version 2 1 february 1999", 0.95),
    ("lgpl-3", r"gnu lesser general public license version 3 29 june 2007", "version 3 29 june 2007", 0.95),
    ("agpl-3", r"gnu affero general public license version 3 19 november 2007", "version 3 19 november 2007", 0.95),
    # Sentences that only one license's text holds.
    ("0bsd", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is", "permission to use", 0.95),
    ("apache-1", r"this product includes software developed by the apache (?:software foundation|group)", "developed by the apache", 0.9),
    ("beerware", r"as long as you retain this notice you can do whatever you want with this stuff", "retain this notice", 0.95),
    ("bsd-3", r"neither the name of(?: \S+){1,20} nor the names of (?:its|their|his|any) contributors may be used to endorse or promote products", "endorse or promote products", 0.95),
    ("bsd-4", r"all advertising materials mentioning features or use of this software must display", "advertising materials", 0.95),
    ("bsl-1", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "person or organization obtaining", 0.95),
    ("busl", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use", "make non production use", 0.95),
    ("cc0", r"has waived all copyright and related or neighboring rights", "waived all copyright", 0.9),
    ("elastic-2", r"you may not provide the software to third parties as a hosted or managed service", "hosted or managed service", 0.95),
    ("hpnd", r"permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted", "permission to use", 0.9),
    ("json", r"the software shall be used for good not evil", "for good not evil", 0.95),
    ("libpng", r"the png reference library is supplied as is", "png reference library", 0.95),
    ("ms-pl", r"this license governs use of the accompanying software if you use the software you accept this license", "governs use of the accompanying", 0.8),
    ("ofl-1", r"this font software is licensed under the sil open font license", "this font software is licensed", 0.95),
    ("openssl", r"this product includes software developed by the openssl project", "developed by the openssl", 0.95),
    ("php-3", r"this product includes php software freely available from", "this product includes php", 0.95),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted", "without a written agreement", 0.95),
    ("psf-2", r"psf is making python available to licensee on an as is basis", "making python available", 0.95),
    ("sleepycat", r"redistributions in any form must be accompanied by information on how to obtain complete source code", "how to obtain complete source code", 0.95),
    ("unicode", r"permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode data files|data files)", "obtaining a copy of", 0.9),
    ("upl-1", r"permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data", "associated documentation and or data", 0.95),
    ("wtfpl", r"you just do what the fuck you want to", "you just do what the", 0.95),
    ("zlib", r"in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable", 0.9),
    # Wordings of no license in particular.
    ("public-domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain", "the public domain", 0.8),
    ("proprietary", r"all rights reserved", "all rights reserved", 0.5),
    ("proprietary", r"(?:may|must) not be (?:copied|reproduced|redistributed) without (?:prior )?(?:written )?permission", "permission", 0.6),
]


def spellings(names: str) -> list[str]:
    """The alternatives of an expression for names."""
    return re.split(r"\|(?![^(]*\))", names)


def fixed_part(spelling: str) -> str:
    """The longest string that every match of a spelling holds."""
    return max(re.split(r"\(\?:[^)]*\)\??|\[[^]]*\]|\\\w\+?|.\?", spelling), key=len)


def closed(names: str) -> str:
    """An expression for names that are followed by the word "license" or hold it."""
    return "|".join(x + ("(?: licen[cs]e)?" if "licen" in x else " licen[cs]e") for x in spellings(names))


class Rule(NamedTuple):
    """``pattern`` can match only where ``keyword`` occurs and, if there are ``names``, one of those."""

    label: str
    pattern: str
    keyword: str
    names: tuple[str, ...]
    confidence: float


#: All rules in order of priority.
RULES = [Rule(label, form.format(name=names, closed=closed(names)), word, tuple(map(fixed_part, spellings(names))), sure) for form, word, sure in FORMS for label, names in NAMES]
RULES += [Rule(label, pattern, word, (), sure) for label, pattern, word, sure in NOTICES]

NOTICE = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: array<string>, "
    "labels: array<string>, score: double>"
)


def plain_words(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space before each, or a line break before the first of a text, and where the words begin."""
    size = words.ends - words.starts
    begins = np.cumsum(size + 1) - size
    out = np.full(int(size.sum()) + len(size) + 1, ord(" "), np.uint8)
    out[begins[np.unique(words.first[:-1][words.counts > 0])] - 1] = ord("\n")
    out[-1] = ord("\n")
    inside = W.ALNUM[words.data]
    out[np.arange(int(size.sum())) + np.repeat(np.arange(1, len(size) + 1), size)] = words.data[inside]
    return out, begins


def resolve(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Detections (priority, start, end) without those that lie within one of better priority, or of equal priority and longer."""
    kept = []
    furthest: dict[int, int] = {}  # how far detections of each priority reach that start here or before
    for order, start, end in sorted(set(found), key=lambda x: (x[1], -x[2], x[0])):
        if all(reach < end or other > order for other, reach in furthest.items()):
            kept.append((order, start, end))
        furthest[order] = max(end, furthest.get(order, end))
    return sorted(kept, key=lambda x: (x[0], x[1] - x[2], x[1]))


def notice_finder() -> Callable[[pa.Array], pa.Array]:
    """A function that gives the ``NOTICE`` of each text."""
    state: dict = {}

    def prepare() -> None:
        import ahocorasick

        state["keywords"] = sorted({k for rule in RULES for k in (rule.keyword, *rule.names) if len(k) > 4})
        automaton = ahocorasick.Automaton()
        for i, k in enumerate(state["keywords"]):
            automaton.add_word(k, i)
        automaton.make_automaton()
        state["automaton"] = automaton
        state["rules"] = [re.compile(rf"(?<!\S)(?:{r.pattern})(?!\S)") for r in RULES]
        priority = {c: i for i, c in enumerate(sorted({r.confidence for r in RULES}, reverse=True))}
        state["priority"] = [priority[r.confidence] for r in RULES]

    def detect(text: str, held: set[str]) -> tuple[set[str], float]:
        found = []
        for i, rule in enumerate(RULES):
            if rule.keyword in held and (not rule.names or any(k in held or len(k) <= 4 and k in text for k in rule.names)):
                found += [((state["priority"][i], i), m.start(), m.end()) for m in state["rules"][i].finditer(text)]
        best = set(resolve([(p, a, b) for (p, _), a, b in found]))
        rules = {RULES[i] for (p, i), a, b in found if (p, a, b) in best}
        labels = {r.label for r in rules}
        # A GNU license's text also names it without the version.
        labels -= {label for _, label, versions in GNU if any(f"{label}-{v}" in labels for v in versions)}
        return labels, max((r.confidence for r in rules), default=0.0)

    def find(text: pa.Array) -> pa.Array:
        if not state:
            prepare()
        words = W.split_words(text, W.ALNUM, lower=True)
        plain, begins = plain_words(words)
        raw = plain.tobytes()
        n = len(words.counts)
        places: list[list] = [[] for _ in range(n)]
        for phrase, label in PHRASES.items():
            at = raw.find(phrase.encode())
            while at >= 0:
                if raw[at - 1] in b" \n" and raw[at + len(phrase)] in b" \n":
                    word = int(np.searchsorted(begins, at))
                    row = int(np.searchsorted(words.first, word, side="right")) - 1
                    places[row].append((word - int(words.first[row]), label))
                at = raw.find(phrase.encode(), at + 1)
        held: dict[int, set[str]] = {}
        for end, i in state["automaton"].iter(raw.decode("latin-1")):
            word = int(np.searchsorted(begins, end, side="right")) - 1
            held.setdefault(int(np.searchsorted(words.first, word, side="right")) - 1, set()).add(state["keywords"][i])
        labels = [{x for _, x in p} for p in places]
        base = [sorted(x) for x in labels]
        score = np.array([0.9 if p else 0.0 for p in places])
        for row, keywords in held.items():
            a, b = words.first[row], words.first[row + 1] - 1
            text_words = raw[begins[a] - 1 : begins[b] + words.ends[b] - words.starts[b] + 1].decode("utf-8", "replace")
            more, sure = detect(text_words, keywords)
            labels[row] |= more
            score[row] = max(score[row], sure)
        return struct_array(
            n_words=words.counts.astype(np.int64),
            n_base=np.array([len(p) for p in places], np.int64),
            first_word=pa.array([min(p)[0] if p else None for p in places], pa.int64()),
            last_word=pa.array([max(p)[0] if p else None for p in places], pa.int64()),
            base_labels=pa.array(base, pa.list_(pa.string())),
            labels=pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
            score=score,
        )

    return find


def license_notices(docs: DataFrame, keep: list[str], name: str = "notice") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the license ``NOTICE`` found in ``text``.

    ``score`` is the confidence of the surest rule that matched, 0 for none. A
    null or empty text has no words and no labels, equal rows have equal
    notices, and an empty table stays empty.
    """
    return annotate(docs, notice_finder(), name, NOTICE, keep)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every row of the documents table."""
    found = license_notices(load_table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "notice.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
