"""Personal data in texts, by expansion from anchors.

One Aho-Corasick pass finds the few characters that personal data can't do without:
at-signs, plus signs, digits, `://` and cues such as `token` or `iban`. From each anchor
a small parser finds the boundaries and checks the value, so the cost of a text
follows its anchors and not its length times the number of patterns.

Kinds, in the order of their spans: `email`; `ip` (four numbers up to 255); `card`
(13 to 19 digits that pass the Luhn check); `phone` (a plus sign and 9 to 15 digits);
`login` (a URL with a user name before its host); `account` (what a cue announces: an IBAN
that passes its check, in one piece or in groups; an account, passport or social security
number, also without a colon; or a value of at least six characters with a digit after
`=` or `:`). Spans of one kind never overlap; spans of different kinds can. Positions
count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
CUES = ("account", "api_key", "iban", "passport", "password", "secret", "ssn", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_QUAD = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@\"'<>]+@[^\s/?#@\"'<>]+")
_SCHEME = re.compile(r"[a-z][a-z0-9+.-]*\Z", re.I)
_VALUE = re.compile(r"\s{0,2}[=:]\s{0,2}[\"']?([A-Za-z0-9_+/=-]{6,})")
_TITLE = r"(?:[ _-]?(?:number|num|no|nr)\b\.?)?\s{0,2}(?:[=:#]|is\b)?\s{0,2}[\"']?"
_IBAN = re.compile(_TITLE + r"([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30})", re.I)
_NUMBERS = {
    "account": re.compile(_TITLE + r"([0-9](?:[ -]?[0-9]){5,33})(?![A-Za-z0-9])", re.I),
    "passport": re.compile(_TITLE + r"([A-Z]{0,2}[0-9]{6,9})(?![A-Za-z0-9])", re.I),
    "ssn": re.compile(_TITLE + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![A-Za-z0-9])", re.I),
}
_TITLED_VALUE = re.compile(r"[ _-]?(?:number|num|no|nr)\b\.?" + _VALUE.pattern, re.I)
# Characters of an IBAN by country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
        31: "MT SC", 32: "LC",
    }.items()
    for country in countries.split()
}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), ("://", "/"), *((str(d), "0") for d in range(10))]:
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("=", len(form)))
    found.make_automaton()
    return found


def _is_byte(digits: str) -> bool:
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def _luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the IBAN that follows a cue ending at `at`, if its check digits are right."""
    found = _IBAN.match(text, at)
    size = _IBAN_SIZES.get(found[1][:2].upper()) if found else None
    places = [k for k in range(*found.span(1)) if text[k] not in " -"][:size] if size else []
    if not size or len(places) < size or text[places[-1] + 1 : places[-1] + 2].isalnum():
        return None
    value = "".join(text[k] for k in places)
    if not value.isascii():  # some other letters count as a latin one in another case
        return None
    whole = int("".join(str(int(c, 36)) for c in value[4:] + value[:4]))
    return (places[0], places[-1] + 1) if whole % 97 == 1 else None


def _account(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Start and end of the value that `cue`, ending at `at`, announces."""
    if cue in ("iban", "account") and (span := _iban(text, at)):
        return span
    if cue in _NUMBERS:
        if number := _NUMBERS[cue].match(text, at):
            return number.span(1)
        value = _VALUE.match(text, at) or _TITLED_VALUE.match(text, at)
    else:
        value = _VALUE.match(text, at) if cue != "iban" else None
    return value.span(1) if value and any(map(str.isdigit, value[1])) else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by kind and then by start."""
    spans: dict[str, list[tuple[str, int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    for end, (anchor, size) in _anchors().iter(text) if text else ():
        at = end - size + 1
        if anchor == "0":
            if at >= done["card"]:
                number = _NUMBER.match(text, at)
                done["card"] = number.end()
                digits = re.sub("[ -]", "", number[0])
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append(("card", at, number.end()))
            if at >= done["ip"]:
                quad = _QUAD.match(text, at)
                done["ip"] = quad.end() if quad else _DIGITS.match(text, at).end()
                if quad and all(_is_byte(p.lstrip("0")) for p in quad.groups()):
                    spans["ip"].append(("ip", at, quad.end()))
        elif anchor == "@" and at >= done["email"]:
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if domain and start < at:
                done["email"] = domain.end()
                spans["email"].append(("email", start, domain.end()))
        elif anchor == "+" and at >= done["phone"]:
            phone = _PHONE.match(text, at + 1)
            if phone:
                done["phone"] = phone.end()
                if 9 <= sum(map(str.isdigit, phone[0])) <= 15:
                    spans["phone"].append(("phone", at, phone.end()))
        elif anchor == "/" and at >= done["login"]:
            scheme, login = _SCHEME.search(text, max(0, at - 20), at), _LOGIN.match(text, end + 1)
            if scheme and login:
                done["login"] = login.end()
                spans["login"].append(("login", scheme.start(), login.end()))
        elif anchor == "=" and at >= done["account"]:
            if value := _account(text, text[at : end + 1].lower(), end + 1):
                done["account"] = value[1]
                spans["account"].append(("account", *value))
    return [s for kind in KINDS for s in spans[kind]]


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """`text` with every span replaced by its kind in angle brackets; spans that overlap become one."""
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in whole texts.

    Returns one row per input row: the id and `spans`, an array of (kind, start, end) by
    kind and start; it is empty for null and empty texts. Repeated rows stay, and other
    columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_found, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_col)


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with personal data in `text_col` replaced by its kind, like `<email>`; other columns stay."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_spans(t)), na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))
