"""All addresses and numbers below are made up for these tests."""

import re

from textmill.llm import personal_data as pii

TEXTS = ["", None, "no data", "mail a.b@c.de, x@y, @z.com a@b.c_d@e.f- q@@r.st %@1.2", "1.2.3.4 and 1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4 1.2.3",
         "4111 1111 1111 1111 and 4111111111111112 4111-1111-1111-1111-2", "+1 (446) 555-8962, +12 3, +49 30 1234567 +1+1 234 567 8901", "é +4111111111111111 x",
         "1" * 50000, "+1" + " " * 3000 + "x", "a" * 50000 + "@", "1.1." * 3000]


def by_hand(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(d[::-1])) % 10 == 0
    patterns = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
                (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
                (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
                (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, (p, good) in enumerate(patterns) for m in re.finditer(p, text) if good(m[0])]


def test_fixed_patterns():
    for text in TEXTS[:8] + [TEXTS[8][:500], TEXTS[9], TEXTS[10][:500], TEXTS[11]]:
        assert pii.base_spans(text or "") == by_hand(text), text


def test_field_adds_numbers_like_the_known_ones(spark):
    rows = [(k, f"call +1 ({200 + k}) 555-{1000 + 7 * k} or pay, year {1900 + k} 17 {k}") for k in range(300)]
    rows += [(1000, "call (446) 555-8962 now"), (1001, None), (1002, "in 1999 and 2004 17 3"), *[(2000 + k, t) for k, t in enumerate(TEXTS)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = pii.train(docs.where("doc_id < 1000"))
    got = {r[0]: [tuple(s) for s in r[1]] for r in docs.select("doc_id", pii.find_personal_data(docs.text, field)).collect()}
    assert got[1000] == [(3, 5, 19, False)] and got[1001] == [] and got[1002] == []
    for k, text in enumerate(TEXTS[:8]):
        assert [s[:3] for s in got[2000 + k] if s[3]] == by_hand(text)
    assert pii.train(docs.where("false")).weights == {}
