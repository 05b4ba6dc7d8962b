"""Personal data: base spans against the plain patterns, disguised ones against their source characters.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

from aidlens.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(2 * d, 10)) if i % 2 else d
    return total % 10 == 0


def holds(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a@b.c", "@", ".", " ", "-", "+", "1", "23", "255", "256", "0", "4111 1111 1111 1111", "x", "_", "(", "é", "+49 30 1234567", "a@", ".d", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        expected = {k: [m.span() for m in re.finditer(p, text) if holds(k, m[0])] for k, p in PLAIN.items()}
        assert pii.base_spans(text) == expected, text


def found(text):
    return {(kind, text[start:end]) for kind, spans in pii.find_spans(text)[1].items() for start, end in spans}


def test_disguises_map_back_to_the_source():
    assert found("write to jo.doe (at) mail [dot] example.org now") == {("email", "jo.doe (at) mail [dot] example.org")}
    assert found("é: jo at mail dot example dot org.") == {("email", "jo at mail dot example dot org")}
    assert found("jо@mаil.example.org") >= {("email", "jо@mаil.example.org")}  # Cyrillic о and а
    assert found("call +49 three zero one two three four five six seven eight today") == {
        ("phone", "+49 three zero one two three four five six seven eight")}
    assert found("ip １９２.168.0.1!") == {("ip", "１９２.168.0.1")}
    assert found("We met at noon (at home), one two people dot.") == set()


def test_signs_are_disguised_independently():
    for text in ("jane@example dot com", "jane (at) example dot com", "jane at example (dot) com", "jane dot doe at example dot com",
                 "jane dot doe@example.com", "jane [dot] doe at example.com", "jane@mail.example dot com", "jane.doe at mail.example {dot} com"):
        plain = {("email", m[0]) for m in re.finditer(PLAIN["email"], text)}
        assert found(f"Write to: {text}, please") == {("email", text)} | plain, text
    for text in ("jane(@)example(.)com", "jane <at> example <dot> com", "jane[@]mail.example{.}com", "jane at example(.)com", "jane@example<.>com"):
        assert found(f"Mail {text}, please") == {("email", text)}
    assert found("f(.) and g<.> at noon (.) <@> (@)") == set()
    assert found("reach me at jane.doe (at) example dot com") == {("email", "jane.doe (at) example dot com")}
    assert found("host 192 dot 168.0 (dot) 1!") == {("ip", "192 dot 168.0 (dot) 1")}
    assert found("Read more at www.example.com, or at noon connect the dot at home") == set()


def test_base_spans_stay_beside_disguised_ones():
    rng = random.Random(6)
    parts = ["jane", "doe", "a1", "@", ".", " at ", " dot ", " (at) ", "[dot]", " ", "com", "192.168.0.1", "one two three", "о", ", "]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        base, every = pii.find_spans(text)
        assert all(set(base[kind]) <= set(every[kind]) for kind in base), text


def test_words_after_a_complete_address_are_no_part_of_it():
    assert found("Mail bob@example.com dot matrix printers") == {("email", "bob@example.com")}
    assert pii.masked("Mail bob@example.com dot matrix printers") == "Mail <email> dot matrix printers"
    assert pii.masked("Mail jane dot doe@mail.example dot com now") == "Mail <email> now"


def test_table_result_and_masking(spark):
    rows = [(1, "a@b.cd and jo at mail dot org", "x"), (2, None, None), (3, "", "y"), (4, "9" * 200_000 + "a" * 200_000, None), (4, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    result = {r.doc_id: r for r in pii.find(docs).collect()}
    assert (result[1].n_email, result[1].n_disguised, result[1].spans) == (1, 1, "email:0:6,email:11:29")
    assert result[2].base_sha256 == result[3].base_sha256 and result[2].spans == ""
    masked = pii.mask(docs)
    assert masked.schema == docs.schema
    texts = [r.text for r in masked.orderBy("doc_id").collect()]
    assert texts[:3] == ["<email> and <email>", None, ""]
    assert pii.find(docs.limit(0)).count() == pii.mask(docs.limit(0)).count() == 0
