"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score.

Emails, IP addresses, payment cards (Luhn) and phone numbers with a country code are always reported
when they have the right form. Other proposals carry a score: an IBAN needs its country's length and a
correct mod-97 checksum, a national number or a phone number without a country code needs a word nearby that names it.

A null or empty text has no spans. Texts of any length are searched whole, and every pattern takes
time in proportion to the length. Positions are code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.spans import Covered, Span, span_table

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "national", "local_phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looks ahead only, since upper-case words or another IBAN may follow in the same form.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))")
#: Characters of an IBAN by country, without spaces.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-])")

#: Words that name a kind of number, searched in the text before and after it.
CONTEXT = {
    "iban": re.compile(r"\b(iban|account|konto|compte|cuenta|bank)\b", re.I),
    "national": re.compile(r"\b(ssn|social security|national id|tax id)\b", re.I),
    "local_phone": re.compile(r"\b(phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
}
#: Score of a proposal by its form alone, what a context word adds, and the least score reported.
FORM_SCORE = {"iban": 0.9, "national": 0.4, "local_phone": 0.3}
CONTEXT_SCORE, LEAST_SCORE, NEARBY = 0.4, 0.6, 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(code: str) -> bool:
    """Whether an IBAN's check digits are right."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Numbers with right check digits, each as long as its country's are; of other countries the longest form counts."""
    free = 0  # where the last number ended
    for m in _IBAN.finditer(text):
        start, end = m.span(1)
        if start < free:
            continue
        places = [i for i in range(start, end) if text[i] != " "]
        length = _IBAN_LENGTHS.get(text[start:start + 2], len(places))
        if len(places) < length or (len(places) > length and places[length] == places[length - 1] + 1):
            continue
        end = places[length - 1] + 1
        if mod97(text[start:end].replace(" ", "")):
            yield start, end
            free = end


def _emails(text: str) -> Iterator[Span]:
    free = 0  # where the last address ended
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < m.start():
            yield "email", start, m.end()
            free = m.end()


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, cards and phone numbers, leftmost and without overlap within each kind."""
    spans = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def scored_spans(text: str, taken: list[Span]) -> list[tuple[str, int, int, float]]:
    """Further proposals that don't overlap ``taken``, with their scores."""
    out: list[tuple[str, int, int, float]] = []
    matches = lambda pattern: (m.span() for m in pattern.finditer(text))
    for kind, places in (("iban", _ibans(text)), ("national", matches(_NATIONAL)), ("local_phone", matches(_LOCAL_PHONE))):
        covered = Covered([*taken, *(s[:3] for s in out)])
        for start, end in places:
            if covered.overlaps(start, end):
                continue
            near = text[max(0, start - NEARBY):start] + " " + text[end:end + NEARBY]
            score = FORM_SCORE[kind] + (CONTEXT_SCORE if CONTEXT[kind].search(near) else 0.0)
            if score >= LEAST_SCORE:
                out.append((kind, start, end, min(score, 1.0)))
    return out


def _order(span: Span) -> tuple:
    return (KINDS + ADDED_KINDS).index(span[0]), span[1], span[2]


def _find(texts: pd.Series) -> pd.DataFrame:
    whole = [t or "" for t in texts]
    base = [base_spans(t) for t in whole]
    return span_table(base, [[s[:3] for s in scored_spans(t, b)] for t, b in zip(whole, base)], KINDS, _order)


def personal_data(text: Column) -> Column:
    """A struct with the number of spans of each base kind, their digest, and all spans as text."""
    return F.pandas_udf(_find, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of :func:`personal_data`, one row per document."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")
