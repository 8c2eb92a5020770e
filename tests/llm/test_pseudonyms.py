"""Pseudonyms of personal values; all values are made up for the test."""

import datetime
import random
import re

from patentlens.llm import pseudonyms

SCHEMA = "doc_id long, text string, values string"


def replaced(spark, texts):
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    return [r.text for r in pseudonyms.pseudonymise_documents(rows, "key").orderBy("doc_id").collect()]


def luhn(number):
    digits = [int(d) for d in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_values_keep_their_format_and_validity(spark):
    values = ["+1 (017) 555-7713", "078-05-1120", "4111111111111111", "4111 1111 1111 1111", "7536784127813050", "Ann.26@mail6.example.com", "212-555-0187"]
    out = replaced(spark, [f"é {v}### {v}, {v}!!" for v in values])
    for value, text in zip(values, out):
        new = re.fullmatch(r"é (.*)### \1, \1!!", text)[1]
        assert new != value and shape(new) == shape(value)
        if len(re.sub(r"\D", "", value)) == 16:
            assert luhn(new) == luhn(value)
    assert out[5].startswith("é ") and out[5].endswith("@mail6.example.com!!") and out[0].startswith("é +1 (")


def test_long_numbers_without_check_digit_stay(spark):
    texts = ["card 4111 1111 1111 1112", "order 2024000000000018", "at 1700000000001 ms", "no. 1234567890123456789"]
    assert all(luhn(t) for t in texts)
    assert replaced(spark, texts) == texts


def test_addresses_and_dates_stay_valid(spark):
    texts = ["1.43.173.185", "255.255.255.255", "2024-02-29", "31.12.1999", "02/28/1850", "2023-02-30", "99/99/1999", "256.1.1.1", "1.2.3.4.5"]
    out = replaced(spark, texts)
    assert all(re.fullmatch(r"\d+(\.\d+){3}", t) and all(int(x) < 256 for x in t.split(".")) for t in out[:2])
    for text, new, layout in zip(texts[2:5], out[2:5], ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y")):
        assert new != text and datetime.datetime.strptime(new, layout)
    assert out[5:] == texts[5:]


def test_dates_at_the_ends_of_the_calendar_keep_their_format(spark):
    days = ["0001-01-01", "0003-12-31", "0400-02-29", "31.12.9999", "9999-01-01", "9900-01-01", "01/01/0017"]
    for day, new in zip(days, replaced(spark, days)):
        assert shape(new) == shape(day) and datetime.datetime.strptime(new, "%Y-%m-%d" if "-" in day else "%d.%m.%Y" if "." in day else "%m/%d/%Y")
    low, high = pseudonyms.WHOLE_SPANS
    ends = [(datetime.date(1920, 1, 1) + datetime.timedelta(d)).isoformat() for d in (*range(low - 20, low + 200), *range(high - 200, high + 20))]
    new = replaced(spark, ends)
    assert len(set(new)) == len(ends) and all(datetime.date.fromisoformat(d) for d in new)


def test_a_session_without_key_draws_its_own(spark):
    rows = spark.createDataFrame([(1, "at 1.43.173.185", None)], SCHEMA)
    spark.conf.unset(pseudonyms.KEY_SETTING)
    first, second = (pseudonyms.pseudonymise_documents(rows).first().text for _ in range(2))
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert first == second != pseudonyms.pseudonymise_documents(rows).first().text
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_different_values_stay_different(spark):
    rng = random.Random(1)
    days = [(datetime.date(1920, 1, 1) + datetime.timedelta(d)).isoformat() for d in range(0, 46_656, 16)]
    numbers = [f"{n:03d}-{n % 97:02d}-{n:04d}" for n in range(900)]
    short = [f"a{i}@x.org" for i in range(10)] + [f"b{i}@x.org" for i in range(10)]
    for values in (days, numbers, short):
        rng.shuffle(values)
        assert len(set(replaced(spark, values))) == len(values)


def test_other_text_stays(spark, tmp_path):
    texts = [None, "", " ", "No. 12345, 4.0 and version 3.", "a@b", "1234567890123456789012", "@", "x" * 100_000, "10 11 12"]
    assert replaced(spark, texts) == texts
    assert replaced(spark, []) == []
    spark.createDataFrame([(1, "at 1.43.173.185 and 1.43.173.185", None), (1, None, None), (None, "", None)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    texts = sorted(pseudonyms.pseudonymised_documents(spark, str(tmp_path)).collect(), key=repr)
    assert [r.text for r in texts[1:]] == [None, ""] and len(set(texts[0].text[3:].split(" and "))) == 1
