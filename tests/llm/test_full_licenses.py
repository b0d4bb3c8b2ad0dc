"""Documents that are the complete text of a long licence."""

from __future__ import annotations

import os

from starmart.llm import license_texts, licenses


def test_complete_long_licences_are_known(spark):
    folder = os.path.join(os.path.dirname(license_texts.__file__), "full_licenses")
    names = sorted(os.listdir(folder))
    assert {"Apache-2.0.txt", "GPL-3.0.txt", "MPL-2.0.txt"} <= set(names)
    rows = []
    for k, name in enumerate(names):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            rows.append((k, " ".join(f.read().upper().split(" "))))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {k: name.removesuffix(".txt") for k, name in enumerate(names)}
