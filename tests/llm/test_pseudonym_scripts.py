"""Pseudonyms in scripts other than Latin.  All personal data here is made up for the test."""

import re

import pytest

from thermowatch.llm import pseudonyms

ARABIC = str.maketrans("0123456789", "٠١٢٣٤٥٦٧٨٩")


def replaced(text):
    return pseudonyms.pseudonymise_text(pseudonyms.Feistel(b"key"), text)


@pytest.mark.parametrize("value", ["4111 1111 1111 1111", "4111111111111111", "10.20.30.40", "1980-02-29", "3/7/2021",
                                   "123-45-6789", "+1 (212) 555-0188", "DE89 3704 0044 0532 0130 00"])
def test_numbers_in_any_digits_get_the_same_pseudonym(value):
    made, count = replaced(f"x {value} y")
    assert count == 1 and value not in made
    assert replaced(f"x {value.translate(ARABIC)} y") == (made.translate(ARABIC), 1)


def test_numbers_that_fail_their_check_stay_in_any_digits():
    for text in ("1 ٠١٢٣٤٥٦٧٨٩٠١٢٣", "४१११ ११११ ११११ १११२", "٩٩٩.١.١.١"):
        assert replaced(text) == (text, 0)
    assert replaced("1 ٤١١١١١١١١١١١١١١١")[1] == 1


def test_names_and_passwords_in_any_letters():
    made, count = replaced("иван@почта.рф, password=пароль-секрет; ПАВЕЛ@mail.ru")
    assert count == 3 and not re.search("иван|почта|пароль|секрет|ПАВЕЛ|mail", made)
    assert re.fullmatch(r"[а-ѿ]{4}@[а-ѿ]{5}\.рф, password=[а-ѿ]{6}-[а-ѿ]{6}; [Ѐ-ѿ]{5}@[a-z]{4}\.ru", made)


def test_short_secrets():
    for text, kept in {"password=abc123": "password=", "pwd: x7y8": "pwd: ", '"token": "q1w2e3"': '"token": "',
                       "passwd=p@ss!wo": "passwd="}.items():
        made, count = replaced(text)
        assert count == 1 and made.startswith(kept) and made != text and len(made) == len(text)
    assert replaced("The secret: hard work, and a token: hope.")[1] == 0


def test_letters_of_a_script_are_permuted_among_themselves():
    feistel = pseudonyms.Feistel(b"k")
    assert len({feistel.characters(c, "t") for c in "абвгдежзик"}) == 10
    assert feistel.characters("漢字", "t") != "漢字"
