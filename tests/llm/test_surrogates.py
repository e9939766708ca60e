"""Entities that surrogates replace. All names, numbers and secrets are made up for the tests."""

from __future__ import annotations

import re

import pytest

from orderlake.llm import surrogates


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.safe for r in surrogates.replace_entities(docs, "key").orderBy("doc.doc_id").collect()]


def shape(text: str) -> str:
    return re.sub(r"\d", "0", text)


def test_credentials_are_replaced_whole(spark):
    secrets = ["Zk3+/q9" * 60 + "==", "eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl-_x", "p@ss.word.com!x9"]
    keys = ["API_KEY=", "Password: ", "access_token=", "client_secret = ", "db_password=", "SECRET_KEY_BASE=", '"apiKey": "']
    texts = [f"set {key}{secret}{key[-1] if key[-1] == chr(34) else ''} now" for key in keys for secret in secrets]
    for text, safe in zip(texts, replaced(spark, texts)):
        start, end = text.index(next(s for s in secrets if s in text)), len(text) - len(" now")
        assert safe[:start] == text[:start] and safe[end:] == " now" and len(safe) == len(text)
        assert not set(re.findall(r"\w{5,}", text[start:end])) & set(re.findall(r"\w{5,}", safe[start:end]))
    phrase, = replaced(spark, ['password="correct horse battery" is set'])
    assert "horse" not in phrase and phrase.endswith('" is set')


def test_phone_numbers_in_any_grouping(spark):
    numbers = ["+49 30 1234567", "+33 1 23 45 67 89", "+44 20 7946 0958", "5552485000", "030 1234567", "01 23 45 67 89",
               "(030) 1234567", "+1 (988) 555-2485"]
    for number, safe in zip(numbers, replaced(spark, [f"call {n} now" for n in numbers])):
        assert safe != f"call {number} now" and shape(safe) == shape(f"call {number} now")
    one, other = replaced(spark, ["+49 30 1234567", "+49301234567"])
    assert one.replace(" ", "") == other and one.startswith("+49 ")
    others = ["on 01/02/2023 and 01.02.2023", "0.12345678901", "in 2023, 1700000000 seconds"]
    assert replaced(spark, others) == others


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    text = "Smith came. Mr John Smith sat down, Smith said. John's hat and Smithson stayed. Prof. Dr. Weber met Weber."
    safe, = replaced(spark, [text])
    found = re.fullmatch(r"(\w+) came\. Mr (\w+) (\w+) sat down, (\w+) said\. (\w+)'s hat and Smithson stayed\. "
                         r"Prof\. Dr\. (\w+) met (\w+)\.", safe).groups()
    assert found[0] == found[2] == found[3] != "Smith" and found[1] == found[4] != "John"
    assert found[5] == found[6] != "Weber"


@pytest.mark.parametrize("name", ["O'Brien", "Smith-Jones", "D’Angelo"])
def test_names_with_apostrophes_and_hyphens(spark, name):
    safe, = replaced(spark, [f"Mr {name} and Mx {name} left; {name}'s car stayed"])
    assert not any(part in safe for part in re.split("['’-]", name) if len(part) > 1)


def test_code_and_prose_stay(spark):
    texts = ["const token = tokenizer.encode(text)", "password: required for login", "version 1.2.3.4 is out", "at 12:30:45",
             "token = get_token(user1)", "std::vector and a::b", "the bearer of responsibilities", "999.1.2.3", "sk-learn"]
    assert replaced(spark, texts) == texts


@pytest.mark.parametrize("before, secret, kept", [
    ("SSN ", "123-45-6789", ""), ("host ", "2001:db8:85a3::8a2e:370:7334", ""), ("host ", "fe80::1ff:fe23:4567:890a", ""),
    ("Authorization: Bearer ", "abcDEF123456.ghiJKL7890-x", ""), ("use ", "sk_live_" + "4eC39HqLyjWDarjt", "sk_live_"),
    ("use ", "ghp_" + "a1B2c3D4e5F6g7H8i9J0", "ghp_"), ("password=", "correcthorse", ""), ("host ", "10.20.30.40", ""),
    ("token: ", "0123456789abcdef0123456789abcdef", "")])
def test_known_forms_are_replaced_in_kind(spark, before, secret, kept):
    safe, = replaced(spark, [f"{before}{secret} now"])
    found = safe[len(before):-len(" now")]
    assert safe == f"{before}{found} now" and found != secret and found.startswith(kept)
    if re.fullmatch("[0-9a-f:]+", secret):
        assert re.fullmatch("[0-9a-f:]+", found) and len(found) == len(secret)


@pytest.mark.parametrize("text, script", [("Mr Иван Петров", "[\u0400-\u04ff]+"), ("Mr Νίκος Παππάς", "[\u0370-\u03ff]+")])
def test_names_keep_their_script(spark, text, script):
    safe, = replaced(spark, [text])
    assert safe != text and re.fullmatch(f"Mr {script} {script}", safe)
