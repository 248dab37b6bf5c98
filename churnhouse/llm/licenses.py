"""Recognising licences in texts by their sentences.

A text's sentences are normalised and looked up in a table of known licence
sentences, which turns the text into a short sequence of identifiers. Licence
rules are ordered identifier sequences: a rule matches where its identifiers
follow one another, whatever unknown sentences lie between. A rule inside a
longer matching rule is dropped. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier.
SENTENCES = {
    "mit-name": "Released under the MIT License",
    "mit-name-2": "Licensed under the MIT License",
    "mit-name-3": "This project is licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache-name": "Licensed under the Apache License, Version 2.0",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-name-2": "Licensed under the GNU General Public License, version 3",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-name": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-name": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-name": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

#: Licence rules: SPDX identifier and the sentences that make it, in order.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-name-2"]),
    ("MIT", ["mit-name-3"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-name"]),
    ("GPL-3.0-only", ["gpl3-name-2"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
]

#: Every known sentence has one of these, so other texts need no splitting.
ANCHORS = ("licen", "permission", "redistribut", "copyright", "warranty")

# Sentences end at a mark before white space (but not in "v. 2.0"), at a colon that
# ends a line, at an empty line, or before an address. A clause's number ("2. ") belongs to no sentence.
# "You may not use" starts one after its comma or semicolon too.
_SENTENCE_END = r"[.:;!?]\s+[0-9]{1,2}[.)]\s+|[.!?]+\s+(?![0-9])|:\s*\n\s*|\n\s*\n|[,;]\s+(?=(?i:you\s+may\s+not\s+use))|\s+(?=https?://)"


def normalised(text: Column) -> Column:
    """Lower-case letters and figures, with one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def known_sentences(text: Column) -> Column:
    """Identifiers of the text's known sentences, in order.

    A sentence may run over several lines, and a line may end without a mark, so
    both whole sentences and their single lines are looked up.
    """
    sentences = F.split(text, _SENTENCE_END)
    readings = F.flatten(
        F.transform(sentences, lambda s: F.when(s.contains("\n"), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s)))
    )

    def identifier(sentence: Column) -> Column:
        plain = normalised(sentence)
        return F.transform(
            F.array(plain),
            lambda p: F.coalesce(*[F.when(p == normalised(F.lit(known)), name) for name, known in SENTENCES.items()]),
        )[0]

    return F.filter(F.transform(readings, identifier), lambda i: i.isNotNull())


def _sequence(names: list[str]) -> str:
    return "".join(f"<{name}>" for name in names)


def matching_licenses(identifiers: Column) -> Column:
    """Licences whose rules the identifier sequence satisfies, by name."""
    found = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    # Longer rules first; what a longer rule has used is gone for its parts.
    ordered = sorted(RULES, key=lambda r: -len(r[1]))
    state = F.struct(found.alias("left"), F.expr("cast(array() as array<string>)").alias("names"))
    rules = F.array(*[F.struct(F.lit(_sequence(ids)).alias("ids"), F.lit(name).alias("name")) for name, ids in ordered])

    def apply(state: Column, rule: Column) -> Column:
        hit = state["left"].contains(rule["ids"])
        return F.when(
            hit,
            F.struct(
                F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
                F.concat(state["names"], F.array(rule["name"])).alias("names"),
            ),
        ).otherwise(state)

    return F.aggregate(rules, state, apply, lambda s: F.array_sort(F.array_distinct(s["names"])))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences of every row of ``docs``.

    Returns the id, ``sentences`` (identifiers of known sentences, in order) and
    ``licenses`` (sorted names). NULL, empty and unlicensed texts have empty
    lists; repeated rows stay repeated; other columns are left out.
    """
    text = F.col("text")
    lower = F.lower(text)
    worth = F.greatest(*[lower.contains(a) for a in ANCHORS])
    nothing = F.expr("cast(array() as array<string>)")
    found = docs.select(F.col(id_col), F.col(text_col).alias("text")).select(
        id_col, F.when(worth, known_sentences(text)).otherwise(nothing).alias("sentences")
    )
    return found.select(
        id_col, "sentences", F.when(F.size("sentences") > 0, matching_licenses(F.col("sentences"))).otherwise(nothing).alias("licenses")
    )
