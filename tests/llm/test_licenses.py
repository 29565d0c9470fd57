"""License notices in small texts, some of them odd."""

import pytest

from tillroll.llm import licenses


def labels(text):
    words = licenses.WORD.findall(text.encode().translate(licenses.ASCII_LOWER))
    scanner = licenses.Scanner(licenses.signature_rules())
    return [scanner.rules[m.rule].label for m in scanner.scan(words)]


@pytest.mark.parametrize("text, found", [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
    ("uses the Apache\nlicense", ["apache"]),
    ("// SPDX-License-Identifier: MPL-2.0", ["mpl-2.0"]),
    ("Released under the MIT License.", ["mit"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
    ("Licensed under CC BY-NC 4.0", ["cc-by-nc-4.0", "cc-by"]),
    ("the GNU Lesser General Public License 2.1", ["lgpl-2.1", "gpl"]),
    ("see the Apache License 2.0", ["apache-2.0"]),
    ("under the terms of the GNU GPLv3", []),
    ("released under the terms of the GNU GPLv3", ["gpl-3.0"]),
    ("Er fuhr mit dem Boost, an Apache flew by, and the artistic director had a license", []),
    ("© 2021 X. Tous droits réservés", ["reserved"]),
    ("all rights all rights reserved", ["reserved"]),
])
def test_notices(text, found):
    assert labels(text) == found


def test_every_rule_has_its_keyword_and_can_match():
    rules = licenses.signature_rules()
    assert len(rules) > 300
    for rule in rules:
        assert rule.keyword in rule.pattern.pattern or rule.keyword in (b"waived",), rule


def test_matches_within_others_are_left_out_whatever_their_number():
    rules = [licenses.Rule(str(p), b"x", None, p, 1.0) for p in range(3)]
    found = [licenses.Match(*m) for m in [(0, 9, 1), (1, 3, 2), (1, 3, 0), (5, 9, 1), (8, 12, 2), (0, 9, 2), (8, 11, 1)]]
    kept = licenses.Scanner(rules).without_contained(found)
    inside = lambda a, b: b is not a and b.start <= a.start and b.end >= a.end and b.rule <= a.rule
    assert sorted(kept) == sorted(m for m in found if not any(inside(m, other) for other in found))


def test_rows_of_every_kind(documents):
    long = "word " * 60_000 + "general public license"
    rows = licenses.find_licenses(documents([(1, None), (2, ""), (2, ""), (None, "Все CC BY"), (3, long)])).collect()
    assert sorted((r.doc_id or 0, r.n_words, [(m.label, m.start) for m in r.found if m.fixed]) for r in rows) == [
        (0, 3, [("cc-by", 1)]), (1, 0, []), (2, 0, []), (2, 0, []), (3, 60_003, [("gpl", 60_000)])]
    assert licenses.find_licenses(documents([])).count() == 0
