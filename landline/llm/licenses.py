"""Licences recognised by their sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence identifiers, as in identifier tags, and the names by which notices call them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license", "Apache 2.0 license"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    **{f"{name}-{which}": [] for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for which in ("only", "or-later")},
}
#: What stands before the names in a notice or an identifier tag, in normalised form.
NOTICE = (
    r"^(?:(?:this|the) (?:\w+ ){1,2}is |it is )?(?:dual )?(?:licensed|released|distributed) under (?:either (?:of )?)?(?:the )?(?:terms of (?:the )?)?"
    r"|^spdx license identifier "
)
#: What stands between and after the names there.
BETWEEN_NAMES = r" (?:or|and) (?!later\b)(?:the )?| (?:see|at your option)\b.*"
#: Sentences of full licence texts.
SENTENCES = {
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions:"),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies."),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met:"),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution."),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission."),
    "apache-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "apache-foundation-header": (
        "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License."),
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    **{
        key: (
            f"You can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software"
            f" Foundation, either version {version} of the License, or (at your option) any later version.")
        for key, name, version in (
            ("gpl2-terms", "General", "2"), ("gpl3-terms", "General", "3"), ("lgpl2.1-terms", "Lesser General", "2.1"),
            ("lgpl3-terms", "Lesser General", "3"), ("agpl3-terms", "Affero General", "3"),
        )
    },
}
#: Where a sentence ends: after its closing mark ("v. 2.0" and "Inc. nor" have none), after "... is free software;", whatever
#: the program's name, and at lines without letters or digits, as between the paragraphs of a comment.
SENTENCE_END = r"(?<=[.:!?]|\bsoftware;)(?<!\bv\.)(?!\s+nor\b)\s+(?:\d+\. |[-*] )?|\n[^\p{L}\p{N}\n]*\n\s*"
#: Licences and the sentences that make them up, in order. Longer rules come before those they contain.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-2.0-or-later", ["gpl2-terms"]),
    ("GPL-3.0-or-later", ["gpl3-terms"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-terms"]),
    ("LGPL-3.0-or-later", ["lgpl3-terms"]),
    ("AGPL-3.0-or-later", ["agpl3-terms"]),
    ("GPL-2.0", ["gpl2-title"]),
    ("GPL-3.0", ["gpl3-title"]),
    ("LGPL-3.0", ["lgpl3-title"]),
    ("AGPL-3.0", ["agpl3-title"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-foundation-header"]),
    ("MPL-2.0", ["mpl2-header"]),
    *((name, [f"{name}-named"]) for name in NAMES),
]


def normalised(sentence: Column) -> Column:
    """Lower-case letters, digits and inner dots; anything else is one space."""
    plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])", " ")
    return F.trim(F.regexp_replace(plain, " +", " "))


def keys(sentence: Column) -> Column:
    """What to look up for a normalised sentence: itself and, in a notice, each name after "named".

    The holder whom a sentence names is replaced by "the copyright holder".
    """
    names = F.split(F.regexp_replace(sentence, NOTICE, ""), BETWEEN_NAMES)
    holder = F.regexp_replace(sentence, "^neither the name of .+ nor the names of its", "neither the name of the copyright holder nor the names of its")
    notice = F.concat(F.array(sentence), F.transform(names, lambda name: F.concat(F.lit("named "), name)))
    return F.when(sentence.rlike(NOTICE), notice).otherwise(F.array(F.when(sentence.startswith("neither"), holder).otherwise(sentence)))


def known_sentences(docs: DataFrame) -> DataFrame:
    """The fixed table of known sentences and names: ``sentence`` (normalised) and ``sentence_id``."""
    names = [(f"{key}-named", f"named {name}") for key, names in NAMES.items() for name in (key, *names)]
    entries = F.array(*[F.struct(F.lit(key).alias("sentence_id"), F.lit(text).alias("text")) for key, text in [*SENTENCES.items(), *names]])
    return docs.sparkSession.range(1).select(F.inline(entries)).select(normalised(F.col("text")).alias("sentence"), "sentence_id").distinct()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Recognise licences in every whole text.

    Texts are cut at sentence ends and blank lines (so wrapped lines stay together) and, apart from that, at line
    ends (so a notice after an unfinished line is seen). Known sentences become identifiers; a licence
    is found where its rule's identifiers follow each other, with any unknown text in between. A
    two-clause rule does not count where the same sentences belong to the three-clause one.

    Returns one row per input row: ``doc_id, licenses`` (sorted, without repeats), ``sentence_ids`` (in
    text order) and ``licensed``. NULL and empty texts have no licence. Rows that share a ``doc_id``
    get the licences of all of them.
    """
    def cut(pattern: str, kind: int) -> DataFrame:
        return docs.select("doc_id", F.lit(kind).alias("kind"), F.posexplode(F.split("text", pattern)).alias("place", "sentence"))

    known = F.broadcast(known_sentences(docs))  # a few hundred rows, fixed by the tables above
    found = cut(SENTENCE_END, 0).union(cut(r"\s*\n\s*", 1))
    found = found.withColumn("sentence", normalised(F.col("sentence"))).withColumn("sentence", F.explode(keys(F.col("sentence"))))
    sequences = found.join(known, "sentence").groupBy("doc_id", "kind").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "sentence_id"))), lambda s: s["sentence_id"]).alias("ids")
    )
    text = F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" "))
    matches = []
    for license_, ids in RULES:
        pattern = " " + "  ".join(ids) + " "
        longer = [" " + "  ".join(other) + " " for _, other in RULES if len(other) > len(ids) and other[: len(ids)] == ids]
        left = text
        for other in longer:
            left = F.replace(left, F.lit(other), F.lit(""))
        matches.append(F.when(F.contains(left, F.lit(pattern)), F.lit(license_)))
    by_document = sequences.withColumn("licenses", F.array_compact(F.array(*matches))).groupBy(F.col("doc_id").alias("found_in")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("licenses")))).alias("licenses"),
        F.max_by("ids", F.struct(F.size("ids"), -F.col("kind"))).alias("sentence_ids"),
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(by_document, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id",
        F.coalesce("licenses", none).alias("licenses"),
        F.coalesce("sentence_ids", none).alias("sentence_ids"),
        (F.size(F.coalesce("licenses", none)) > 0).alias("licensed"),
    )
