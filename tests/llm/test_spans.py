"""Personal data and secrets against plain searches, and odd rows. All numbers, keys and addresses are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourwise.llm import personal_data, secret_scan
from hourwise.llm.spans import Covered

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def plain_personal(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if max(map(int, m.group().split("."))) <= 255]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a1@.+- 0(é", max_size=40))
def test_personal_spans_equal_plain_search(text):
    assert sorted(personal_data.base_spans(text)) == sorted(plain_personal(text))


@pytest.mark.parametrize("digits,right", [("4111111111111111", True), ("4111111111111112", False), ("79927398713", True)])
def test_luhn(digits, right):
    assert personal_data.luhn(digits) is right


def test_iban_checksum():
    assert personal_data.mod97("GB82WEST12345698765432")
    assert not personal_data.mod97("GB83WEST12345698765432")


def made_up_iban(country: str, rest: str) -> str:
    digits = "".join(str(int(c, 36)) for c in rest + country + "00")
    return f"{country}{98 - int(digits) % 97:02d}{rest}"


def test_ibans_end_where_their_country_says():
    ibans = [made_up_iban("ES", "21000418450200051332"), made_up_iban("PL", "109010140000071219812874"), made_up_iban("DE", "370400440532013000")]
    grouped = [" ".join(i[k:k + 4] for k in range(0, len(i), 4)) for i in ibans]
    for iban in ibans + grouped:
        for after in ("", " EUR 500", " EURO 500 PAID", " A", ", thanks", " paid"):
            assert [s[:3] for s in personal_data.scored_spans(f"to {iban}{after}", [])] == [("iban", 3, 3 + len(iban))], (iban, after)
        assert personal_data.scored_spans(f"to {iban}7", []) == []
    assert len(personal_data.scored_spans(" ".join(grouped), [])) == 3


def test_context_decides_on_national_numbers():
    with_word = personal_data.scored_spans("her ssn is 123-45-6789 today", [])
    assert [s[:3] for s in with_word] == [("national", 11, 22)]
    assert personal_data.scored_spans("part 123-45-6789 is out of stock", []) == []


def test_personal_data_of_odd_rows(spark):
    rows = [(1, "mail é bob@example.org or +49 30 1234567", "x"), (2, None, "x"), (None, "", "x"), (1, "nothing", None), (1, "nothing", None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(found) == 5
    first = next(r for r in found if r.n_email)
    assert first.spans == "email:7:22,phone:26:40"
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert {r.base_sha256 for r in found if not r.n_email} == {hashlib.sha256(b"").hexdigest()}


def test_personal_data_of_an_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["token", "API_key", "apikey", "Password", "=", ":", " ", '"', "abcdefgh", "a1", "K", "AKIA", "0123456789abcdef", "é"]), max_size=12))
def test_secret_spans_equal_plain_search(parts):
    text = "".join(parts)
    want = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 16]
    want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 32]
    assert secret_scan.base_spans(text) == want


def made_up_findings(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random keys in assignments, and dated file names in prose."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    codes, labels = [], []
    for i in range(n):
        if i % 2:
            before, token = "credential: ", "".join(rng.choice(letters, 28))
        else:
            before, token = "see the file ", f"report-{rng.integers(2000, 2030)}-quarter-{rng.integers(1, 5)}"
        text = before + token + " and more"
        codes.append(secret_scan.encoded(text, len(before), len(before) + len(token)))
        labels.append(i % 2)
    return np.array(codes), np.array(labels)


def test_network_recalls_held_out_secrets():
    codes, labels = made_up_findings(600, seed=1)
    network = secret_scan.train_network(codes, labels)
    codes, labels = made_up_findings(200, seed=2)
    reported = network.probability(codes) >= network.threshold
    assert reported[labels == 1].mean() >= 0.9
    assert reported[labels == 0].mean() <= 0.05


def test_keys_without_a_digit_are_judged(spark):
    network = secret_scan.train_network(*made_up_findings(600, seed=1))
    docs = spark.createDataFrame([(1, "credential: QwhTzUbKxNpVrJsD and more")], "doc_id long, text string")
    assert secret_scan.find_secrets(docs, network).first().spans == "token:12:28"


def test_network_gradient_lowers_the_loss():
    codes, labels = made_up_findings(200, seed=3)
    loss = lambda net: -np.log(np.where(labels == 1, (p := net.probability(codes)), 1 - p) + 1e-9).mean()
    assert loss(secret_scan.train_network(codes, labels, epochs=6)) < loss(secret_scan.train_network(codes, labels, epochs=1))


def test_secrets_of_odd_rows(spark):
    key = "0123456789abcdef" * 2
    rows = [(1, f'é token = "{key}"', 5), (2, None, 5), (None, "", 5), (3, "x" * 200_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hex int")
    assert secret_scan.fit_secret_network(docs.where("doc_id = 2")) is None
    found = {r.doc_id: r for r in secret_scan.find_secrets(docs, None).collect()}
    assert len(found) == 4
    assert found[1].spans == "assign:2:43,hex:11:43"
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 0, 1)
    assert found[2].spans == found[None].spans == found[3].spans == ""


def test_overlap():
    covered = Covered([("a", 5, 8), ("b", 7, 10), ("a", 20, 21)])
    assert [covered.overlaps(*x) for x in ((0, 5), (0, 6), (9, 12), (10, 20), (20, 21))] == [False, True, True, False, True]
