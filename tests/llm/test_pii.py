import datetime

from hypothesis import given, strategies as st

from riskloom.llm.pii import _luhn, permute, pseudonymise, pseudonymise_column, restore

# All personal data in this file is made up for the tests.
KEY = b"test key"
VALUES = {
    "email": ["ann.lee42@mail.example.com", "x@example.org"],
    "card": ["4111 1111 1111 1111", "5500000000000004", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "phone": ["+1 (555) 010-4477", "+49 30 1234567", "(555) 010-4477"],
    "social": ["123-45-6789", "899-99-9999"],
    "address": ["10.20.30.40", "255.255.255.255"],
    "date": ["1984-02-29", "31.12.1999", "12/31/1999", "05/06/1984"],
}


def test_every_kind_keeps_its_format_and_can_be_turned_back():
    for kind, values in VALUES.items():
        for value in values:
            text = f"Ask é {value}, or wait {value}."
            changed, finds = pseudonymise(text, KEY)
            assert [f[0] for f in finds] == [kind] * 2, value
            new = [changed[s : s + n] for _, s, n in finds]
            assert new[0] == new[1] != value
            assert pseudonymise(changed, KEY, backwards=True)[0] == text
            if kind == "card":
                digits = "".join(c for c in new[0] if c.isdigit())
                assert _luhn(digits[:-1]) == int(digits[-1])
            if kind != "address":
                assert [c.isdigit() for c in new[0]] == [c.isdigit() for c in value]
            if value == "1984-02-29":
                datetime.date.fromisoformat(new[0])


def test_numbers_are_found_before_more_digits_or_capitals():
    card, iban = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    for value, after in [(card, " 12/26"), (card, " 123"), (card, "-2026"), (iban, " BIC"), (iban, " GEBABEBB"), (iban, " EUR 100")]:
        text = f"From 10.20.30.40: {value}{after}."
        changed, finds = pseudonymise(text, KEY)
        alone = pseudonymise(value, KEY)[0]
        assert alone != value and alone + after in changed, text
        assert restore(changed, finds, KEY) == text


def test_invalid_values_stay():
    for text in ["4111 1111 1111 1112", "2021-02-30", "999.1.1.1", "000-12-3456", "GB82 WEST 1234 5698 7654 33", "a@b", "3.14", "1234"]:
        assert pseudonymise(text, KEY) == (text, [])


@given(st.integers(1, 400))
def test_permutation_is_one_to_one(size):
    images = [permute(KEY, "test", v, size) for v in range(size)]
    assert sorted(images) == list(range(size))
    assert [permute(KEY, "test", v, size, backwards=True) for v in images] == list(range(size))


def test_equal_values_stay_linked_across_rows(spark):
    rows = [(1, "mail x@example.org", "clash"), (2, "x@example.org!", None), (3, None, None), (4, "", None), (5, "a " * 200_000 + "10.20.30.40", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, pii string").repartition(3)
    got = {r["doc_id"]: r for r in pseudonymise_column(df, "key").collect()}
    assert got[1]["text"][5:] == got[2]["text"][:-1] != "x@example.org"
    assert (got[3]["text"], got[3]["pii"], got[4]["text"]) == (None, [], "")
    assert len(got[5]["pii"]) == 1
    assert pseudonymise_column(df.limit(0), "key").count() == 0
