"""Tokens, packing, benchmark passages, languages, pages and licences, on texts made up for the tests."""

import os
import re
import textwrap
import zlib

import numpy as np
from tokenizers import Tokenizer

from landline.llm.decontamination import find_contamination, proximity_matches
from landline.llm.language_id import identify_languages, predict, train
from landline.llm.licenses import SENTENCES, scan_licenses
from landline.llm.packing import pack_documents, sum_of_squares_fit
from landline.llm.page_text import extract_pages
from landline.llm.token_counts import count_tokens

TEXTS = [
    "The rain in Spain,*** doesn't stay!", "naïve café — 12,345 €", "日本語のテキスト", "a" * 3000, "x <|endoftext|> y<|ENDOFTEXT|>z",
    "", None, " \n\t ", " wide　space\x1c", "é it's WE'LL 'quoted'", "word, " * 6000,
]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_match_the_library(documents):
    library = tokenizer("byte_bpe_50k.json")
    for row in count_tokens(documents(enumerate(TEXTS))).collect():
        text = TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)


def test_packing_round_trip(documents):
    library, sequences, total = tokenizer("word_bpe_49k.json"), {}, 0
    pieces = pack_documents(documents(enumerate(TEXTS))).collect()
    for number, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.piece)
        assert [(p.piece, p.start) for p in own] == [(k, 2048 * k) for k in range(-(-len(ids) // 2048))]
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + 2048].tobytes()) for p in own)
        total += len(ids)
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_sum_of_squares_fills_bins():
    lengths = np.sort(np.random.default_rng(5).integers(1, 60, 3000))[::-1]
    bins, _ = sum_of_squares_fit(lengths, 100)
    assert len(set(bins.tolist())) <= -(-int(lengths.sum()) // 100) + 1


def test_contamination_is_exact(spark, documents):
    item = "One two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([("a", item), ("b", "Élan vital!"), ("c", None), ("d", "..."), (None, "x")], "item_id string, text string")
    docs = [
        (1, f"Before {item.upper().replace(' ', ' - ')} after"), (2, "one two three four five six seven eight nine 10 eleven twelve"),
        (3, "with Élan, vital and Élan vital"), (4, None), (5, ""), (6, "two three four five six seven eight nine ten eleven"),
    ]
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in find_contamination(documents(docs), benchmark).collect()}
    assert got == {
        1: (14, 12, 1, True), 2: (12, 0, 0, False), 3: (6, 4, 1, True), 4: (0, 0, 0, False), 5: (0, 0, 0, False), 6: (10, 10, 1, True),
    }
    assert {r.doc_id for r in proximity_matches(documents(docs), benchmark).where("item_id = 'a'").collect()} >= {1}
    assert not find_contamination(documents(docs), benchmark.limit(0)).where("contaminated").count()


def test_benchmark_items_without_an_id(spark, documents):
    benchmark = spark.createDataFrame([(None, "Élan vital!"), (None, None)], "item_id string, text string")
    got = find_contamination(documents([(1, "with élan vital"), (2, "with Élan vital")]), benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_items, r.contaminated) for r in got] == [(0, 0, False), (2, 1, True)]
    assert got[1].items_sha256 == got[0].items_sha256


def test_language_backs_off_to_character_grams(spark, documents):
    rows = [("the house and the garden are green", "en"), ("das haus und der garten sind grün", "de"), (None, "en"), ("x", None)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(1, "The gardens"), (2, "Gärten und Häuser"), (3, None), (4, "12 !"), (5, "")]
    got = {r.doc_id: r.lang_pred for r in predict(documents(texts), model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    untrained = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in predict(documents(texts), untrained).collect()} == {"und"}


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='ad'>Buy<div>now</div></div><article><header><h1>Head &amp; tail</h1></header><p>One<br>two &lt;3\n three<p>Four"
        "<div id='comments'><p>First!</p></div><table><tr><td>a</td><td>b</td></tr></table></article><footer>(c)</footer></body>"
    )
    rows = [(1, "u", page), (2, None, None), (None, "u", "<p>plain<aside>no</aside>"), (4, "u", "")]
    got = [tuple(r) for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()]
    text = "Head & tail\n\nOne two <3 three\n\nFour\n\na b"
    assert got == [(1, "u", text, len(text)), (2, None, "", 0), (None, "u", "plain", 5), (4, "u", "", 0)]


def test_labels_and_missing_end_tags(spark):
    pages = {
        "<body class='single no-sidebar'><p>Kept": "Kept",
        "<html id=social><article class='post comments-open comments'><p>One<p class=ad>Buy<p>Two</article>": "One\n\nTwo",
        "<div><p class=ad>Buy <b>now</b></div>After": "After",
        "<ul><li>a<li class=ad>Buy<ul><li>this</ul>now<li>b<li class=promo>x</ul><p>c": "a\n\nb\n\nc",
        "<head><title>T</title><body><p>Text<div class='comments'><div><nav></div>x</div>end": "Text\n\nend",
    }
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id bigint, url string, html string")
    assert [r.text for r in extract_pages(rows).orderBy("page_id").collect()] == list(pages.values())


def test_articles_in_careless_markup(spark):
    long = "Long text. " * 30
    pages = {
        f"<body><div><nav><a>Menu</a></div><article><p>{long}</article>": long.strip(),
        f"<article><a href=x>Teaser</a> short</article><div class=content><p>{long}</div>": long.strip(),
        "<main><h1>A</h1><p class='notice'>Mind this.<p class='promo'>Buy</main>": "A\n\nMind this.",
        "<div class='site-header'>S</div><div class='nav-menu'>N</div><p>Text<div class='sidebar-left'>L</div><section class='comments-section'>C": "Text",
        f"<article><p>{long}<article><p>First comment</article><p>End</article>": f"{long.strip()}\n\nEnd",
        "<div class='sidebar-left'><p>All there is</div>": "All there is",
        "<div class='content-sidebar-wrap'><p>Wrapped</div>": "Wrapped",
    }
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id bigint, url string, html string")
    assert [r.text for r in extract_pages(rows).orderBy("page_id").collect()] == list(pages.values())


def test_short_license_notices(documents):
    held = SENTENCES["bsd-endorsement"].replace("the copyright holder", "Writers & Sons, Inc.")
    notices = {
        "// SPDX-License-Identifier: Apache-2.0\nint main;": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "Licensed under either of the MIT license or Apache-2.0 license at your option.": ["Apache-2.0", "MIT"],
        "   GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n Copyright (C)": ["GPL-3.0"],
        "\n\n".join([*(SENTENCES[f"bsd-{k}"] for k in ("grant", "source", "binary")), held]): ["BSD-3-Clause"],
        "This project is licensed under the MIT License agreement of Writers": [],
        "The SPDX-License-Identifier is Apache-2.0 or so": [], "MIT": [], "He licensed under the table": [],
    }
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(enumerate(notices))).collect()}
    assert got == dict(enumerate(notices.values()))


def test_every_language_keeps_its_share(spark, documents):
    many = [(f"the house number {chr(97 + i % 26)}{chr(97 + i // 26)} and the garden", "en") for i in range(300)]
    rows = [*many, *[("la maison est verte", "fr")] * 500, ("talo on vihreä", "fi")]
    model = train(spark.createDataFrame(rows, "text string, lang string"), documents=50, words=3, grams=40)
    assert model.languages == ["en", "fi", "fr"] and {"talo", "on", "maison"} <= set(model.words)
    texts = [(1, "the garden"), (2, "vihreä talo"), (3, "la maison"), (4, "½ ² Ⅷ"), (5, "x² talo")]
    got = {r.doc_id: r.lang_pred for r in predict(documents(texts), model).collect()}
    assert got == {1: "en", 2: "fi", 3: "fr", 4: "und", 5: "fi"}


def test_wrapped_license_headers(documents):
    gnu = (
        "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the"
        " Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    )
    apache = 'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    headers = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 A. Writer\n\n{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-notice']}\n\nTHE SOFTWARE IS"),
        ("GPL-3.0-or-later", gnu.format("This program", ":", "General", ",", "3")),
        ("GPL-2.0-or-later", gnu.format("Landline", ";", "General", ";", "2")),
        ("LGPL-2.1-or-later", gnu.format("This library", ";", "Lesser General", ";", "2.1")),
        ("LGPL-3.0-or-later", gnu.format("This program", ":", "Lesser General", ",", "3")),
        ("AGPL-3.0-or-later", gnu.format("This program", ":", "Affero General", ",", "3")),
        ("Apache-2.0", f"Licensed under {apache} You may obtain a copy of the License at"),
        ("Apache-2.0", f"See the NOTICE file. The ASF licenses this file to You under {apache}"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"),
    ]
    rows = []
    for mark in ("", " * ", "# "):
        for name, header in headers:
            lines = [line for part in f"Copyright 2020 A. Writer\n\n{header}".split("\n") for line in textwrap.wrap(part, 70) or [""]]
            rows.append((len(rows), name, "\n".join((mark + line).rstrip() for line in lines)))
    got = {r.doc_id: r.licenses for r in scan_licenses(documents([(i, text) for i, _, text in rows])).collect()}
    assert got == {i: [name] for i, name, _ in rows}


def test_licenses(documents):
    bsd = "\n".join(re.sub(r"(.{60}\S*) ", r"\1\n", SENTENCES[k]) for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"))
    rows = [
        (1, "notes\nReleased under the MIT License.\nmore"), (2, f"Intro. {bsd}"), (3, bsd.split("Neither")[0]), (4, None), (5, ""),
        (6, "The MIT License is short."), (7, SENTENCES["mit-notice"] + " " + SENTENCES["mit-grant"]), (None, "Licensed under CC BY 4.0"),
    ]
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(rows)).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"], 4: [], 5: [], 6: [], 7: [], None: ["CC-BY-4.0"]}


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    judged = identify_languages(docs).where("held_out").join(docs.where("lang is not null"), "doc_id").where("lang_pred <> 'und'")
    right, total = judged.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right / total > 0.95, (right, total)
