"""Texts of a megabyte full of matches, license wordings, and markup that is never closed."""

from __future__ import annotations

import re
import time

import pyarrow as pa
import pytest

from sessionflow.llm.licenses import notice_finder
from sessionflow.llm.page_language import visible_text
from sessionflow.llm.personal_data import find_personal_data

WORDINGS = {
    'Licensed under the Apache License (the "License"); you may not use this file except in compliance with the License.': "apache-2",
    "In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\"": "0bsd",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "bsl-1",
    "This program is made available under the terms of the Eclipse Public License 2.0 which is available at": "epl-2",
    "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl-3",
    "The person has waived all copyright and related or neighboring rights to this work": "cc0",
}


def test_license_texts_without_a_name():
    found = notice_finder()(pa.array(list(WORDINGS))).to_pylist()
    assert {text: x["labels"] for text, x in zip(WORDINGS, found)} == {text: [label] for text, label in WORDINGS.items()}


@pytest.mark.parametrize("unit, labels", [("licensed under the apache license 2.0. ", ["apache-2"]), ("all rights reserved ", ["proprietary"])])
def test_text_full_of_licenses(unit, labels):
    began = time.time()
    assert notice_finder()(pa.array([unit * (1000000 // len(unit))])).to_pylist()[0]["labels"] == labels
    assert time.time() - began < 20


def test_visible_text(rng):
    markup = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
    parts = ["<script", "<SCRIPT>", "</script>", "</script ", "<style>", "</style>", ">", "<", "<!--", "-->", "&", "amp;", "x", " ", "é"]
    for _ in range(3000):
        html = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert visible_text(html) == markup.sub(" ", html)


@pytest.mark.parametrize("unit", ["<script>", "<!-- ", "<", "</script"])
def test_page_of_unclosed_markup(unit):
    began = time.time()
    visible_text(unit * (1000000 // len(unit)))
    assert time.time() - began < 20


def test_text_full_of_addresses(make_docs):
    # Made-up addresses.
    text = " ".join(f"a{i}@mail.example" for i in range(50000))
    began = time.time()
    spans = find_personal_data(make_docs([(1, text)])).first().spans
    assert time.time() - began < 60
    assert len(spans) == 50000 and text[spans[-1].start : spans[-1].end] == "a49999@mail.example"
