"""Pseudonyms keep formats and links.  All personal values here are made up."""

import re
from datetime import date, timedelta

from villaledger.llm.pii import pseudonymise

VALUES = ["anna.b-9@mail.example.com", "+49 (30) 555-0101", "10.0.0.1", "1987-02-28", "4111 1111 1111 1111",
          'token = "0123456789abcdef0123"']
INVALID = ["300.1.1.1", "1987-02-30", "4111111111111112", "12345", "x@y", "1.2.3.4.5"]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    return [(r.text, r.n_replaced) for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_values_change_within_their_format_and_stay_linked(spark):
    text = "ä " + " , ".join(VALUES) + "."
    (first, n), (second, _), (other, m) = replaced(spark, [text, "again: " + text, " ".join(INVALID)])
    assert n == len(VALUES) and second == "again: " + first
    assert (other, m) == (" ".join(INVALID), 0)
    mail, phone, address, date, card, secret = first[2:-1].split(" , ")
    assert not set(VALUES) & {mail, phone, address, date, card, secret}
    assert shape(mail) == shape(VALUES[0]) and mail.endswith("@mail.example.com")
    assert shape(phone) == shape(VALUES[1]) and phone.startswith("+49 ")
    assert all(0 <= int(x) < 256 for x in address.split("."))
    assert re.fullmatch(r"(19|20)\d\d-[01]\d-[0-3]\d", date)
    assert shape(card) == shape(VALUES[4]) and luhn(card)
    assert re.fullmatch(r'token = "[0-9a-f]{20}"', secret)
    assert replaced(spark, [text], key="another")[0][0] != first


def test_card_numbers_next_to_other_numbers(spark):
    card, plain, short = "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005"
    around = [(card, "", " 12/27"), (plain, "", " 123"), (plain, "2 ", ""), (card, "", " 123"), (card, "1234 ", " 12 27"),
              (short, "7 ", " 1234"), (plain, "", "-123"), (card, "", " " + plain[:-1] + "2"), (plain, "1987-02-30 ", "")]
    alone = dict(zip((card, plain, short), (t for t, _ in replaced(spark, [card, plain, short]))))
    assert all(luhn(new) and new != old for old, new in alone.items())
    got = replaced(spark, [before + number + after for number, before, after in around])
    assert got == [(before + alone[number] + after, 1) for number, before, after in around]
    assert replaced(spark, [f"{plain} {card} {short}"]) == [(" ".join(alone[x] for x in (plain, card, short)), 3)]


def test_other_formats(spark):
    signed = ".".join(("eyJhbGciOiJub25lIn0" * n for n in (1, 40, 3)))
    values = [f'"token": "{signed}"', "password=hunter2hunter", "api_key: 9f8e7d6c5b4a.", "(415) 555-0123", "415-555-0123",
              "31/12/1985", "31.12.1985"]
    got = replaced(spark, [f"see {v} there" for v in values] + ["1985-12-31"])
    assert [n for _, n in got] == [1] * 8
    assert all(shape(new) == shape(f"see {old} there") and old not in new for old, (new, _) in zip(values, got[:5]))
    assert not any(part in got[0][0] for part in signed.split("."))
    year, month, day = got[7][0].split("-")
    assert got[5][0] == f"see {day}/{month}/{year} there" and got[6][0] == f"see {day}.{month}.{year} there"
    stay = ["31/13/1985", "31.02.1985", "token = get_token_2(x)", "the secret: nobody knows", "version 12.10.2024.1", "1-415-555-0123"]
    assert replaced(spark, stay) == [(t, 0) for t in stay]
    long = 'secret = "' + "a1" * 100_000 + '"'
    assert replaced(spark, [long])[0][1] == 1


def test_different_values_stay_different(spark):
    """The permutation covers its whole domain: all dates of three years, all last octets."""
    texts = [str(date(1999, 1, 1) + timedelta(i)) for i in range(1000)] + [f"192.168.7.{i}" for i in range(256)]
    assert len({t for t, n in replaced(spark, texts) if n == 1}) == len(texts)


def test_odd_rows(spark):
    texts = [None, "", "no data", '@ " 9', VALUES[3] * 2, VALUES[3], "x" * 200_000 + " " + VALUES[2]]
    got = replaced(spark, texts)
    assert got[:5] == [(t, 0) for t in texts[:5]]
    assert got[5][1] == got[6][1] == 1 and got[6][0].startswith("x" * 200_000 + " ")
    assert replaced(spark, []) == []
