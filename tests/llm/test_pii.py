import re

from hypothesis import given, settings
from hypothesis import strategies as st

from kurslake.llm.pii import BASE_KINDS, find_spans, mask, mask_personal_data, passes_luhn, report_personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def brute_force(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = lambda pattern, valid: [m.span() for m in pattern.finditer(text) if valid(m)]
    return {
        "email": spans(EMAIL, lambda m: True),
        "ip": spans(IP, lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": spans(CARD, lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": spans(PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }


# All addresses and numbers below are made up for the tests.
PARTS = ["a", "b.c", "@", "@", ".", "..", "-", " ", "  ", "+", "1", "25", "256", "0001", "+49 30 1234567", "4111 1111 1111 1111", "1.2.3.4", "(", ")", "x@y.z", "é", "\n", "5500-0000-0000-0004", "%"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_spans_equal_the_patterns(text):
    found = find_spans(text)
    assert {kind: found[kind] for kind in BASE_KINDS} == brute_force(text)


def test_cues_and_schemes_add_spans():
    text = 'see https://shop.example/a?b=1 and token = "1eb9c654e721b4f8", IBAN DE02120300000000202051'
    found = find_spans(text)
    assert [text[a:b] for a, b in found["url"]] == ["https://shop.example/a?b=1"]
    assert [text[a:b] for a, b in found["account"]] == ["1eb9c654e721b4f8", "DE02120300000000202051"]


def test_identifiers_in_their_common_forms():
    # Made up for the test, but for the IBANs, which are the usual specimens.
    for text, expected in {
        "IBAN DE89 3704 0044 0532 0130 00 and more": "IBAN <account> and more",
        "iban: GB82 WEST 1234 5698 7654 32, BIC": "iban: <account>, BIC",
        "IBAN AT61 1904 3002 3457 3201 BANK": "IBAN <account> BANK",
        "account number: 12345678": "account number: <account>",
        'account_number="12345678"': 'account_number="<account>"',
        "Passport No. C01X00T47": "Passport No. <account>",
        "passport no.C01X00T47.": "passport no.<account>.",
        "İ: User ID ab12345, Customer ID: 7654321": "İ: User ID <account>, Customer ID: <account>",
        "aCCount 1234 5678 9012 is": "aCCount <account> is",
        "SSN 123 45 6789": "SSN <account>",
    }.items():
        assert mask(text) == expected
    for text in ("IBAN DE88 3704 is short", "account number unknown", "an account of 12 34 people", "accounting 1234567", "account no", "token"):
        assert mask(text) == text


def test_masking_merges_overlaps():
    assert mask("write to me@example.org now") == "write to <email> now"
    assert mask("https://me@example.org/x y") == "<url> y"
    assert mask("") == ""


def test_tables_with_odd_rows(spark):
    rows = [(1, None, "k"), (2, "", "k"), (3, "a@b.cd " * 20000, None), (4, "10.0.0.1", "k"), (4, "10.0.0.1", "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    report = {r.doc_id: r for r in report_personal_data(documents).collect()}
    assert (report[1].n_email, report[1].spans, report[3].n_email, report[4].n_ip) == (0, "", 20000, 1)
    masked = mask_personal_data(documents)
    assert masked.columns == documents.columns
    assert sorted((r.doc_id, r.text or "") for r in masked.collect())[-1] == (4, "<ip>")
    assert report_personal_data(documents.limit(0)).count() == 0
