"""Spans against a direct search with the plain patterns.  All personal data here is made up for the test."""

import hashlib
import re

from strata.llm.personal_data import COUNTRY_IBAN, IBAN_LENGTHS, find_personal_data, redact_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def confirmed(kind, match):
    number = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
            "card": lambda: 13 <= len(number) <= 19 and luhn(number), "phone": lambda: 9 <= len(number) <= 15}[kind]()


def base_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if confirmed(kind, m[0])]


TEXTS = [
    None, "", "no data", "é🙂 mail a.b+c@d-e.example.com, then x@y.z_w@v.u and @a.b a@b",
    "192.168.0.1 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0255", "4111 1111 1111 1111 and 4111111111111112 or 5  4111-1111-1111-1111",
    "+1 (269) 555-3296 4111111111111111 end", "+44 20 7946 0958. +1.2 ++1234567890123456 +33 1 23 45 67 89-",
    "x" * 50000 + "@", "1" * 40 + " 12 34", "a@b" + ".c" * 20000, "IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32",
    "GB82WEST12345698765432", "call (212) 555-0142 now", "part (212) 555-0142",
    "pay ES91 2100 0418 4502 0005 1332 SOON", "GB82WEST1234569876543 GB83WEST12345698765432", "ZZ33WEST12345698765432",
    "ZZ33WEST12345698765432 is my account", "(212) 555-0142 is my cell",
]


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    for row in find_personal_data(docs).collect():
        base = base_spans(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in base) for k in PATTERNS]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) | {""}


def test_base_spans_equal_direct_search(documents, sample):
    check(documents(*TEXTS))
    for docs in sample.values():
        check(docs)


def test_further_spans(documents):
    spans = {r.doc_id: r.spans for r in find_personal_data(documents(*TEXTS)).collect()}
    assert spans[6] == "card:18:34,phone:0:17"
    assert spans[11] == "iban:5:32"
    assert spans[12] == "iban:0:22"
    assert spans[13] == "phone:5:19" and spans[14] == ""
    assert spans[15] == "iban:4:33" and spans[16] == ""
    assert spans[17] == "" and spans[18] == "iban:0:22"  # without a known country, words nearby decide
    assert spans[19] == "phone:0:14"


def test_account_number_lengths_of_countries():
    assert all(re.fullmatch(COUNTRY_IBAN, country + "0" * (length - 2)) and not re.fullmatch(COUNTRY_IBAN, country + "0" * (length - 1))
               for length, countries in IBAN_LENGTHS.items() for country in countries.split())


def test_redaction_keeps_rows_and_other_text(documents):
    docs = documents(None, "plain", "é a@b.example, 10.0.0.1!", "to GB82WEST12345698765432.")
    out = redact_personal_data(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == [None, "plain", "é <email>, <ip>!", "to <iban>."]
    assert redact_personal_data(docs.limit(0)).count() == 0
