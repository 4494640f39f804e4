"""Finding and removing personal data.

Patterns find e-mail addresses, IP addresses, payment card numbers and phone
numbers. These protected values can also be given away by words: a name that
occurs in the corpus hardly anywhere but in documents with one address reveals
that address. Co-occurrence in whole documents measures this. With ``p`` the
probability of the value in a document that holds the term, and ``q`` that in
any document, the term discloses the share ``log(p / q) / -log(q)`` of the
value's information. Terms above a threshold are masked wherever they stand.

Most values stand in one document only, so evidence is pooled over values that
share a part: an address's domain and the names in it, and an IP address's
network. ``p`` is estimated from the other documents with the term, plus half a
document in which the value is as frequent as anywhere, or certain if the term
is a name in the address. So a word that merely stands once, beside a value,
discloses nothing, while a rare name spelt out in an address does. Copies of
one document count as one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from .columns import make_room
from .memory import tidy
from .storage import save

KINDS = ("email", "ip", "card", "phone", "term")
SPANS = ArrayType(StructType().add("start", IntegerType()).add("kind", IntegerType()).add("end", IntegerType()))
PARTS = StructType().add("parts", ArrayType(StringType())).add("names", ArrayType(StringType())).add("passage", LongType())

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = r"[\x20\x09-\x0D]+"
PUNCTUATION = ".,;:!?()[]{}<>\"'|*#&%$"
NAME = re.compile(r"[a-z]{2,}")
HALF = 0.5
BROADCAST_BYTES = 16_000_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Searching from each ``@`` keeps the work linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def find_patterns(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every protected value, ordered; ``kind`` indexes ``KINDS``."""
    if not text:
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found)


def find_parts(text: str | None) -> tuple[list[str], list[str], int] | None:
    """Protected values and the parts they may share, the names among these, and a passage that copies have in common."""
    parts, names = set(), set()
    for start, kind, end in find_patterns(text):
        value = text[start:end].lower()
        parts.add(value)
        if kind == 0:
            local, domain = value.split("@")
            parts.add(f"@{domain}")
            names.update(NAME.findall(local))
        elif kind == 1:
            parts.add(value[: value.rindex(".") + 1])
    if not parts:
        return None
    words = text.lower().split()
    passage = min(zlib.crc32(" ".join(words[k : k + 3]).encode("utf-8", "replace")) for k in range(max(1, len(words) - 2)))
    return sorted(parts | names), sorted(names), passage


def find_terms(text: str, terms: Iterable[str], spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every place of ``terms`` outside ``spans``, which are ordered."""
    wanted, found, k, reached = set(terms), [], 0, 0
    for m in WORD.finditer(text):
        term = m[0].strip(PUNCTUATION)
        if term.lower() in wanted:
            start = m.start() + len(m[0]) - len(m[0].lstrip(PUNCTUATION))
            while k < len(spans) and spans[k][0] < start + len(term):
                reached = max(reached, spans[k][2])
                k += 1
            if reached <= start:
                found.append((start, KINDS.index("term"), start + len(term)))
    return found


@F.pandas_udf(SPANS)
@tidy
def protected_spans(texts: pd.Series, terms: pd.Series) -> pd.Series:
    out = []
    for text, given in zip(texts, terms, strict=True):
        spans = find_patterns(text)
        if given is not None:
            spans = sorted(spans + find_terms(text, given, spans))
        out.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
    return pd.Series(out, dtype=object)


@F.pandas_udf(PARTS)
@tidy
def value_parts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([find_parts(t) or (None, None, None) for t in texts], columns=PARTS.names).astype({"passage": "Int64"})


def _words(text: str) -> Column:
    """The different words of a text, in lower case and without punctuation around them."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE))
    return F.array_distinct(F.filter(F.transform(words, lambda w: F.btrim(w, F.lit(PUNCTUATION))), lambda w: F.length(w) > 1))


def disclosing_terms(docs: DataFrame, text: str = "text", threshold: float = 0.9) -> DataFrame:
    """Each ``term`` that gives a protected value, or a part that values share, away."""
    found = docs.select(F.col(text), value_parts(text).alias("value")).where("value.parts IS NOT NULL")
    found = save(found.select(F.monotonically_increasing_id().alias("doc"), "value.*", _words(text).alias("words")))
    parts = found.select("doc", "passage", F.explode("parts").alias("part"))
    with_part = parts.groupBy("part").agg(F.count("*").alias("with_part"))
    total, most = docs.count(), with_part.agg(F.max("with_part")).first()[0] or 0
    # An address holds the names in it, also where these don't stand as words.
    held = found.select("doc", "names", F.explode(F.array_union("words", "names")).alias("term"))
    with_value = held.groupBy("term").agg(F.count("*").alias("with_value"), F.max(F.array_contains("names", F.col("term"))).alias("named"))
    spelt = found.select(F.explode(F.array_except("names", "words")).alias("term"))
    with_term = docs.select(F.explode(_words(text)).alias("term")).union(spelt).groupBy("term").agg(F.count("*").alias("with_term"))
    # Bounds that every disclosing term keeps: p is at most the share of its documents that hold the value.
    chance = max(total, 1) ** (threshold - 1) * (1 - 1e-9)
    likely = with_value.where("with_value > 1 OR named").join(with_term, "term").where(
        (F.col("with_value") >= chance * F.col("with_term")) & (F.col("with_term") * chance <= float(most) ** threshold)
    )
    own = F.col("part") == F.col("term")
    pairs = (
        held.select("doc", "term")
        .join(likely.select("term", "with_term"), "term")
        .join(parts.join(with_part, "part"), "doc")
        .where(own | (F.col("with_part") > 1))
        .groupBy("part", "term")
        .agg(F.count("*").alias("both"), F.countDistinct("passage").alias("seen"), F.first("with_part").alias("with_part"), F.first("with_term").alias("with_term"))
    )
    usual = F.col("with_part") / F.lit(total)
    p = (F.col("seen") - 1 + HALF * F.when(own, 1.0).otherwise(usual)) / (F.col("seen") * F.col("with_term") / F.col("both") - 1 + HALF)
    return pairs.where(F.log(p / usual) / F.greatest(-F.log(usual), F.lit(1e-9)) >= threshold).select("term").distinct()


def mark_personal_data(df: DataFrame, *keys: Column, text: str = "text") -> DataFrame:
    """Add ``spans``: every span to protect as ``(start, kind, end)``, ordered, in code points.

    ``keys`` should identify a row; rows equal in them and in their text get
    the same spans. NULL and empty texts have none. ``spans`` replaces a column of
    its name; names that start with two underscores are left out.
    """
    df = make_room(df, "spans")
    row = F.xxhash64(*keys, F.col(text))
    disclosing = save(disclosing_terms(df, text))
    if (disclosing.agg(F.sum(F.octet_length("term"))).first()[0] or 0) <= BROADCAST_BYTES:
        disclosing = F.broadcast(disclosing)  # spares a shuffle of all words
    places = df.select(row.alias("__row"), F.explode(_words(text)).alias("term"))
    terms = places.join(disclosing, "term").groupBy("__row").agg(F.collect_set("term").alias("__terms"))
    return df.withColumn("__row", row).join(terms, "__row", "left").withColumn("spans", protected_spans(text, "__terms")).drop("__row", "__terms")


def count_spans(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``, one of ``KINDS``."""
    number = KINDS.index(kind)
    return F.size(F.filter(spans, lambda s: s["kind"] == number)).cast("long")


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


@F.pandas_udf(StringType())
@tidy
def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts with every span generalised to its kind, such as ``<email>``. Spans that overlap become one."""
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is None or len(found) == 0:
            out.append(text)
            continue
        parts, done = [], 0
        for span in found:
            if span["start"] >= done:
                parts += [text[done : span["start"]], f"<{KINDS[span['kind']]}>"]
            done = max(done, span["end"])
        out.append("".join([*parts, text[done:]]))
    return pd.Series(out, dtype=object)
