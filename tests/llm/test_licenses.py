"""License notices against an exact search of every window."""

import random

import pytest

from starmart.llm import licenses


TEMPLATES = [(name, template) for name, templates in licenses.NOTICES.items() for template in templates]


def plain_search(text):
    words = licenses.plain_words(text or "")
    runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    found = {}
    for name, template in TEMPLATES:
        own = licenses.plain_words(template)
        wanted = {tuple(own[i:i + 5]) for i in range(len(own) - 4)}
        if len(wanted & runs) / len(wanted) >= 0.8:
            found[name] = max(found.get(name, 0), round(len(wanted & runs) / len(wanted), 6))
    return found


def test_notices_equal_exact_search(spark):
    rng = random.Random(8)
    filler = "the of license work public version under released commons terms code permitted notice apple".split()
    rows = []
    for n in range(200):
        words = rng.choices(filler, k=rng.randint(0, 90))
        for notice in rng.sample([template for _, template in TEMPLATES], k=rng.randint(0, 2)):
            own = notice.upper().split() if n % 3 else notice.split()
            if n % 5 == 0:
                own[-1] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = own
        rows.append((n, " ".join(words), "clash"))
    rows += [(900, None, ""), (901, "", ""), (902, "MIT", "")]
    found = {}
    for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string, license string")).collect():
        found.setdefault(r.doc_id, {})[r.license] = round(r.containment, 6)
    assert found == {n: plain_search(text) for n, text, _ in rows if plain_search(text)}


def test_no_template_matches_without_a_telling_word():
    telling = set(licenses.telling_words([template for _, template in TEMPLATES]))
    for _, template in TEMPLATES:
        runs = set(licenses.word_runs(template))
        assert sum(not telling & set(run) for run in runs) < 0.8 * len(runs)


def test_common_license_texts_and_headers(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public"
           " License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        "MIT": "Copyright (c) 2020 A. Author\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
               " and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without"
               " limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and"
               " to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:",
        "MIT ": "This project is licensed under the MIT License - see LICENSE.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that"
               " the above\ncopyright notice and this permission notice appear in all copies.",
        "GPL-3.0": gnu.format("", 3), "GPL-2.0": gnu.format("", 2), "LGPL-3.0": gnu.format("Lesser ", 3),
        "LGPL-2.1": gnu.format("Lesser ", 2.1), "AGPL-3.0": gnu.format("Affero ", 3),
    }
    found = licenses.find_notices(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name.strip()) for name in texts)


def test_licenses_are_told_apart():
    for name, template in TEMPLATES:
        assert set(plain_search(template)) == {name}


def test_short_notices_are_refused_and_empty_tables_pass(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert licenses.find_notices(empty).count() == 0
    with pytest.raises(ValueError):
        licenses.find_notices(empty, {"x": ("too short",)})
