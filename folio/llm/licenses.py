"""Licence recognition by sentences, with built-in column functions only.

Sentences of a text that speak of licences are normalised and looked up among known
licence sentences. The row of their identifiers is then matched against rules: a
licence is a given order of sentences. Longer rules are tried first, and a sentence
belongs to one licence only. Sentences that speak of licences but aren't known are
counted, as they need a reader.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents

#: Every known sentence holds one of these.
MARKERS = ("licen", "redistribution", "warrant", "permission", "copyright", "spdx", "neither the name")

#: Known sentences, as normalised: small letters and digits, one space between words, no punctuation but inner points.
SENTENCES = {
    "apache2": "licensed under the apache license version 2.0",
    "apache2-long": "licensed under the apache license version 2.0 the license",
    "apache2-use": "you may not use this file except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at",
    "mit": "released under the mit license",
    "mit-under": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation the "
                 "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
                 "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the "
                    "warranties of merchantability fitness for a particular purpose and noninfringement",
    "gpl3": "this work is licensed under the gnu general public license version 3",
    "gpl2": "this work is licensed under the gnu general public license version 2",
    "gpl-terms": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
                 "license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
                    "warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                 "following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
                  "disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                "derived from this software without specific prior written permission",
    "mpl2": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "cc-by": "licensed under cc by 4.0",
    "cc-by-sa": "licensed under cc by sa 4.0",
    "cc-by-nc": "licensed under cc by nc 4.0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4.0 international license",
    "spdx-apache2": "spdx license identifier apache 2.0",
    "spdx-mit": "spdx license identifier mit",
    "spdx-gpl3": "spdx license identifier gpl 3.0 or later",
}

#: Licences and the sentences that make them, in order.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("Apache-2.0", ("apache2-long", "apache2-use", "apache2-copy")),
    ("GPL-3.0-or-later", ("gpl-terms", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-terms",)),
    ("GPL-3.0-or-later", ("spdx-gpl3",)),
    ("GPL-3.0-only", ("gpl3",)),
    ("GPL-2.0-only", ("gpl2",)),
    ("Apache-2.0", ("apache2",)),
    ("Apache-2.0", ("spdx-apache2",)),
    ("MIT", ("mit",)),
    ("MIT", ("mit-under",)),
    ("MIT", ("spdx-mit",)),
    ("MPL-2.0", ("mpl2",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
)


def _marked(text: Column) -> Column:
    """Whether a text in small letters holds a marker."""
    found = F.lit(False)
    for marker in MARKERS:
        found = found | F.contains(text, F.lit(marker))
    return found


def _normalized(text: Column) -> Column:
    """A text as SENTENCES are written, with line breaks only where a sentence may end, one before and one after the text.

    A sentence may end at a stop, colon or semicolon before white space, and at a line
    break, unless the next line goes on in small letters.
    """
    joined = F.regexp_replace(text, r"\n[ \t]*(?=[a-z(])", " ")
    ended = F.concat(F.lit("\n"), F.regexp_replace(F.lower(joined), r"(?<=[.:;!?])\s+", "\n"), F.lit("\n"))
    words = F.regexp_replace(ended, r"[^\p{L}\p{N}.\n]+|\.(?!\p{N})", " ")
    return F.regexp_replace(F.regexp_replace(words, " +", " "), r" ?\n[ \n]*", "\n")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the sentences that speak of licences, in order; ``?`` for unknown ones.

    Known sentences may run over colons, semicolons and line breaks, as notices are
    wrapped anywhere; longer ones are looked for first.
    """
    marked = _normalized(text)
    for name, sentence in sorted(SENTENCES.items(), key=lambda item: -len(item[1])):
        words = "[ \n]".join(map(re.escape, sentence.split()))
        marked = F.regexp_replace(marked, f"\n{words}(?=\n)", f"\n={name}")
    known = lambda x: F.startswith(x, F.lit("="))
    sentences = F.filter(F.split(marked, "\n"), lambda x: known(x) | _marked(x))
    return F.transform(sentences, lambda x: F.when(known(x), F.substring(x, 2, 99)).otherwise("?"))


def _match(ids: Column) -> Column:
    """The licences found in a row of identifiers, and the row without what they used."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(row)} ").alias("row")) for name, row in RULES))
    row = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    start = F.struct(row.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(state, rule):
        hit = F.contains(state["rest"], rule["row"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["row"], F.lit(" | "))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.array_union(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(rules, start, apply)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Documents that speak of licences: doc_id, licenses, sentences (identifiers in order) and n_unknown.

    licenses may be empty, where sentences were found but no rule. Other documents,
    null and empty texts among them, have no row; repeated rows have one each.
    """
    marked = docs.where(_marked(F.lower("text"))).select(F.col("doc_id").cast("long"), sentence_ids(F.col("text")).alias("sentences"))
    return marked.select(
        "doc_id", F.array_sort(_match(F.col("sentences"))["found"]).alias("licenses"), "sentences",
        F.size(F.filter("sentences", lambda x: x == "?")).cast("long").alias("n_unknown"),
    )


def license_report(spark, root: str) -> DataFrame:
    """Licences that documents of the corpus name, and sentences about licences that no rule knows."""
    return find_licenses(documents(spark, root))
