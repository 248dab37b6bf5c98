"""Common licence notices are recognised wrapped and on one line."""

import textwrap

from churnhouse.llm.licenses import SENTENCES, find_licenses

APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
CLAUSES = [SENTENCES[name] for name in ("bsd-source", "bsd-binary", "bsd-endorse")]


def bsd(clauses, between):
    numbered = [f"{number}. {clause}." for number, clause in enumerate(clauses, 1)]
    return between.join([SENTENCES["bsd-grant"] + ":", *numbered])


def test_notices_are_recognised_in_common_layouts(spark):
    wanted = {
        APACHE: ["Apache-2.0"],
        textwrap.fill(APACHE, 70): ["Apache-2.0"],
        bsd(CLAUSES, " "): ["BSD-3-Clause"],
        textwrap.fill(bsd(CLAUSES, " "), 70): ["BSD-3-Clause"],
        "\n".join(textwrap.fill(line, 70) for line in bsd(CLAUSES[:2], "\n").split("\n")): ["BSD-2-Clause"],
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id bigint, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found == dict(enumerate(wanted.values()))
