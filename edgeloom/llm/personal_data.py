"""Find personal data in documents.

Regular expressions propose spans.  Checks on their digits confirm or drop
them: Luhn for payment cards, mod-97 for bank accounts, value and length
limits for addresses and phone numbers.  Words nearby then move a span's
score.  Kinds that plain text often imitates, such as phone numbers without
a country code, count only when such a word supports them.

Every pattern runs in time linear in the text, whatever the text holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import make_room, read_documents, text_column

# Kinds in the order that spans with one start are listed in.  The first
# four are always reported once confirmed.
KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "local_phone"]
CERTAIN = KINDS[:4]

# Score of a confirmed span before its context is read; below MIN_SCORE
# the less certain kinds are dropped.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
# Words near a span that speak for its kind, and words that speak against
# any personal data.
SUPPORT = {
    "email": "mail|email|e-mail|contact|write",
    "ip": "ip|address|host|client|server",
    "card": "card|visa|mastercard|amex|credit|debit|payment",
    "phone": "phone|tel|telephone|call|mobile|cell|fax",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "ssn": "ssn|social security",
    "local_phone": "phone|tel|telephone|call|mobile|cell|fax",
}
SUPPORT_PATTERNS = {k: re.compile(rf"(?<!\w)(?:{w})(?!\w)", re.IGNORECASE) for k, w in SUPPORT.items()}
AGAINST = re.compile(r"(?<!\w)(?:example|sample|version|isbn|order|invoice|test)(?!\w)", re.IGNORECASE)
SUPPORT_WEIGHT, AGAINST_WEIGHT = 0.3, -0.2

# An address from its @ on; what may stand before the @.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match cannot start inside a run of digits, so none is tried there.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses as a leftmost search for name, @ and host finds them.

    Names are read backwards from the @, never past the @ or the address
    before, so long runs without an @ cost nothing.
    """
    free = 0
    for host in EMAIL_HOST.finditer(text):
        start = at = host.start()
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < at:
            yield start, host.end()
            free = host.end()
        else:
            free = max(free, at + 1)


def _confirmed(pattern: re.Pattern, test, text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if test(m.group()))


def _small_parts(address: str) -> bool:
    parts = [p.lstrip("0") for p in address.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _card_number(text: str) -> bool:
    digits = digits_of(text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """The longest part of each candidate, cut at spaces, that checks out."""
    for m in IBAN.finditer(text):
        candidate = m.group()
        while len(candidate) >= 15:
            if mod_97(candidate.replace(" ", "")):
                yield m.start(), m.start() + len(candidate)
                break
            candidate = candidate.rpartition(" ")[0]


FINDERS = {
    "email": emails,
    "ip": lambda t: _confirmed(IP, _small_parts, t),
    "card": lambda t: _confirmed(CARD, _card_number, t),
    "phone": lambda t: _confirmed(PHONE, lambda s: 9 <= len(digits_of(s)) <= 15, t),
    "iban": _accounts,
    "ssn": lambda t: _confirmed(SSN, lambda s: s[:3] not in ("000", "666") and s[0] != "9", t),
    "local_phone": lambda t: _confirmed(LOCAL_PHONE, bool, t),
}


def score(text: str, kind: str, start: int, end: int) -> float:
    around = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} | {text[end : end + CONTEXT_CHARACTERS]}"
    value = BASE_SCORE[kind]
    value += SUPPORT_WEIGHT * bool(SUPPORT_PATTERNS[kind].search(around))
    value += AGAINST_WEIGHT * bool(AGAINST.search(around))
    return round(min(1.0, max(0.0, value)), 3)


def find_spans(text: str | None) -> list[dict]:
    """The personal data in one text by start, then kind.

    Positions count code points, the end is exclusive.  A less certain kind
    is reported only outside other spans.  Null has none.
    """
    found = []
    for kind, finder in FINDERS.items():
        taken = [(s["start"], s["end"]) for s in found]
        for start, end in finder(text or ""):
            value = score(text, kind, start, end)
            clear = kind in CERTAIN or value >= MIN_SCORE and not any(a < end and start < b for a, b in taken)
            if clear:
                found.append({"kind": kind, "start": start, "end": end, "score": value})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def personal_data(docs: DataFrame, name: str = "spans") -> DataFrame:
    """Add ``name``: the personal data in each row's ``text``.

    An input column called ``name`` stays under a free variant of it.
    """
    find = text_column(
        lambda texts: map(find_spans, texts), "array<struct<kind: string, start: int, end: int, score: double>>"
    )
    return make_room(docs, name).withColumn(name, find("text"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document.

    ``base_sha256`` digests the spans of the four certain kinds; ``spans``
    lists all, and ``scores`` how sure each of them is.
    """
    found = personal_data(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s["kind"].isin(CERTAIN))
    return found.select(
        "doc_id",
        *map(of, CERTAIN),
        F.sha2(_joined(certain), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.array_join(F.col("spans.score").cast("array<string>"), ",").alias("scores"),
    )
