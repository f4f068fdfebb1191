"""Replace personal data and credentials by keyed surrogates of the same kind.

An entity gets the same surrogate in every document, and different entities get different ones, so
texts keep who is who without telling it.  A surrogate has the shape of the original: digits stay
digits, letters keep their case and script, card numbers keep a valid check digit valid, addresses of one
domain share a domain, and names keep the gender that their title shows.  Without the key it can't be
led back to the original.

Surrogates are drawn by a keyed hash of the entity and a number of attempts.  All entities of the
corpus are compared in one table: of those that drew the same surrogate, or one that names a real
entity, all but the first draw again until every surrogate is taken once.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.llm.storage import stored
from hopgraph.session import read_table

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
MALE_NAMES = {"latin": ("Adam", "David", "Martin", "Oscar", "Robert", "Thomas"), "cyrillic": ("Антон", "Борис", "Виктор", "Иван", "Максим", "Роман")}
FEMALE_NAMES = {"latin": ("Anna", "Clara", "Eva", "Laura", "Maria", "Nina"), "cyrillic": ("Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга")}
_CONSONANTS = {"latin": "bdfgklmnprstv", "cyrillic": "бвгдзклмнпрст"}
_VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NAME = r"[^\W\d_]*[^\W\d_a-zа-яß-ÿ][^\W\d_]+"
_KEY_NAMES = r"(?i:token|secret|(?:api|access|secret|private|auth|client)[_ -]?key)"
ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<block>(?:(?!-----)[\s\S])+(?=-----END)|(?:\s+[\w+/=]{20,})+)"
    r"|(?P<secret>\bAKIA[0-9A-Z]{16}\b|(?<=[Kk]ey=)[\w+/=-]{8,})"
    r"|(?i:password|passwd|passphrase|pwd)[\"']?[ \t]*[:=][ \t]*[\"']?(?P<password>(?<=\")[^\"\n]+|(?<=')[^'\n]+|[^\s\"']+)"
    rf"|{_KEY_NAMES}[\"']?(?:=[\"']?|[ \t]*[:=][ \t]*(?:[\"']|(?=[\w+/=.-]*\d)))(?P<credential>[\w+/=-]{{8,}}(?:\.[\w+/=-]{{8,}})*)"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ipv6>(?<![\w:.])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:]|\.\d))"
    rf"|(?P<ip>(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d))"
    r"|(?P<card>(?<![\d.,-])\d(?:[ -]?\d){12,18}(?![\d]|[.,-]\d))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{3}\) ?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d))"
    r"|(?<![\w.,+/-])(?:(?P<social>\d{3}-\d\d-\d{4})|(?P<national>(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){1,5}))(?!\w|[.,/-]\d)"
    rf"|\b(?P<title>{'|'.join(MALE_TITLES + FEMALE_TITLES)})\b\.? (?P<name>{_NAME}(?: {_NAME})?)"
)
_DATE = re.compile(r"\d\d([ ./-])\d\d\1\d{2,4}")
#: Attempts to draw a free surrogate before it grows by a letter.
SAME_LENGTH_ATTEMPTS = 3
#: Kinds of text that look different but are one kind of entity.
_SAME_KIND = {"block": "secret", "password": "secret", "credential": "secret", "national": "phone"}
#: Texts without any of these characters or words hold no entity.
_POSSIBLE = re.compile(rf"[\d@]|(?i:passw|pwd|passphrase|token|secret|key)|::|{'|'.join(MALE_TITLES + FEMALE_TITLES)}")


def _checked(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def _iban_rest(iban: str) -> int:
    """Remainder of an account number by 97; 1 if its check digits are right."""
    bare = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97


def _is_address(text: str) -> bool:
    """Whether a text is an IPv6 address of some machine, not a time or a name in code."""
    try:
        return re.search(r"\d", text) is not None and not ipaddress.IPv6Address(text).is_loopback
    except ValueError:
        return False


def entities(text: str | None) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of all entities; a name's kind tells the gender of its title."""
    if not text or not _POSSIBLE.search(text):
        return
    for m in ENTITIES.finditer(text):
        kind = "name" if m["name"] else m.lastgroup
        if kind == "card":
            digits = re.sub(r"\D", "", m["card"])
            # Sixteen digits in a row are taken for a card in any case; other lengths need a valid check digit.
            if len(digits) != 16 and not _checked(digits):
                if not re.match(r"0\d+[ -]", m["card"]) or len(digits) > 15:
                    continue
                kind = "phone"
        start, end = m.span("card" if m["card"] else kind)
        if kind == "iban":
            # Words in capitals may follow.
            ends = (k for k in range(end, start + 14, -1) if not text[k - 1].isspace() and _iban_rest(text[start:k]) == 1)
            end = next(ends, start)
        if (
            start == end
            or kind == "password" and not re.search(r"[^\W_]", m["password"])  # masked already
            or kind == "ipv6" and not _is_address(m["ipv6"])
            or kind == "national" and (_DATE.fullmatch(m["national"]) or not 8 <= len(re.sub(r"\D", "", m["national"])) <= 15)
        ):
            continue
        kind = _SAME_KIND.get(kind, kind)
        if kind == "name":
            kind = "man" if m["title"] in MALE_TITLES else "woman"
        yield start, end, kind


def name_parts(known: dict[tuple[str, str], str]) -> dict[str, str]:
    """Surrogates of the single names within the names known in a text; those of full names come first."""
    parts: dict[str, str] = {}
    for (kind, value), new in sorted(known.items(), key=lambda x: (-x[0][1].count(" "), x)):
        if kind in ("man", "woman"):
            for part, new_part in zip(reversed(value.split(" ")), reversed(new.split(" ")), strict=True):
                parts.setdefault(part, new_part)
    return parts


def replaced(text: str, known: dict[tuple[str, str], str]) -> tuple[str, int]:
    """The text with the ``known`` surrogates of its entities ``(kind, value)``, and the number of places changed.

    Names are also replaced where they stand without a title.
    """
    places = [(a, b, known[kind, text[a:b]]) for a, b, kind in entities(text) if kind not in ("man", "woman")]
    if parts := name_parts(known):
        names = re.compile(rf"(?<![^\W_])(?:{'|'.join(map(re.escape, sorted(parts, key=len, reverse=True)))})(?![^\W_])")
        named = re.compile(rf"{names.pattern}(?: {names.pattern})?")
        taken = [*places, (len(text), len(text), "")]
        at = 0
        for a, b, _ in taken:
            places += [(m.start(), m.end(), names.sub(lambda n: parts[n[0]], m[0])) for m in named.finditer(text, at, a)]
            at = b
    new, at = [], 0
    for a, b, value in sorted(places):
        new += [text[at:a], value]
        at = b
    return "".join([*new, text[at:]]), len(places)


class _Draw:
    """An endless keyed stream of choices."""

    def __init__(self, key: bytes, *parts: object):
        self.seed, self.round, self.left = (key, "\x1f".join(map(str, parts)).encode()), 0, b""

    def below(self, n: int) -> int:
        if len(self.left) < 4:
            key, message = self.seed
            self.left += hmac.new(key, message + self.round.to_bytes(4, "big"), hashlib.sha256).digest()
            self.round += 1
        value, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return value % n


def _same_shape(text: str, draw: _Draw, hexadecimal: bool = False) -> str:
    """Other letters and digits in the same places."""
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    drawn = []
    for c in text:
        if c.isdigit():
            drawn.append(str(draw.below(10)))
        elif c.isalpha():
            new = letters[draw.below(len(letters))]
            drawn.append(new.upper() if c.isupper() else new)
        else:
            drawn.append(c)
    return "".join(drawn)


def _surname(name: str, draw: _Draw, script: str) -> str:
    syllables = 2 + draw.below(3)
    made = "".join(_CONSONANTS[script][draw.below(13)] + _VOWELS[script][draw.below(5)] for _ in range(syllables))
    return made.upper() if name.isupper() else made.capitalize()


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement that an entity draws at an attempt.

    After some attempts, secrets and users of e-mail addresses get longer ones, as few short ones exist.
    """
    draw = _Draw(key, kind, value, attempt)
    longer = "x" * (attempt // SAME_LENGTH_ATTEMPTS)
    if kind == "email":
        user, _, domain = value.rpartition("@")
        host, dot, top = domain.rpartition(".")
        return f"{_same_shape(user + longer, draw)}@{_same_shape(host, _Draw(key, 'domain', domain.lower()))}{dot}{top}"
    if kind == "ipv6":
        return _same_shape(value, draw, hexadecimal=True)
    if kind == "iban":
        drawn = value[:2] + "00" + _same_shape(value[4:], draw)
        return f"{drawn[:2]}{98 - _iban_rest(drawn):02}{drawn[4:]}"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind == "card":
        drawn = value[0] + _same_shape(value[1:-1], draw)
        right = _checked(re.sub(r"\D", "", value))
        return next(drawn + str(d) for d in range(10) if _checked(re.sub(r"\D", "", drawn) + str(d)) == right)
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ .(-])|0+|1(?=[ .-])|", value)[0]
        return code + _same_shape(value[len(code) :], draw)
    if kind in ("man", "woman"):
        script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
        *first, last = value.split(" ")
        names = (MALE_NAMES if kind == "man" else FEMALE_NAMES)[script]
        return " ".join([names[draw.below(len(names))] for _ in first] + [_surname(last, _Draw(key, "surname", last, attempt), script)])
    if value.startswith("AKIA"):
        return "AKIA" + _same_shape(value[4:], draw)
    return _same_shape(value + longer, draw, hexadecimal=re.fullmatch(r"[0-9a-fA-F]+", value) is not None)


def distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, surrogate)`` for the distinct entities ``found (kind, value)``, no surrogate twice."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [surrogate(key, *row) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], ["kind", "value", "attempt", "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    drawn = stored(found.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema), "surrogates")
    taken = Window.partitionBy("surrogate").orderBy("attempt", "kind", "value")
    while True:
        real = drawn.select(F.col("value").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        checked = drawn.withColumn("place", F.row_number().over(taken)).join(real, "surrogate", "left")
        clashes = stored(checked.where("place > 1 OR real").select("kind", "value", (F.col("attempt") + 1).alias("attempt")), "clashes")
        if clashes.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        kept = drawn.join(clashes.select("kind", "value"), ["kind", "value"], "left_anti")
        drawn = stored(kept.unionByName(clashes.mapInArrow(draw, schema)), "surrogates")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the entities in ``docs (text, ...)``; returns all columns as struct ``doc``, the new ``text`` and ``replaced``.

    ``replaced`` counts the places changed.  Null texts stay null, and all else in a text stays as it
    is.  Equal texts, whatever their other columns, are changed alike.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (text_id, kind, text[a:b])
                for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for a, b, kind in entities(text)
            ]
            columns = list(zip(*dict.fromkeys(rows), strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["text_id", "kind", "value"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, known in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                new, count = replaced(text, {(x["kind"], x["value"]): x["surrogate"] for x in known}) if known else (text, 0)
                texts.append(new)
                counts.append(count)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc", "text", "replaced"])

    text_id = F.md5(F.col("text").cast("binary"))
    found = stored(docs.select(text_id.alias("text_id"), "text").mapInArrow(find, "text_id string, kind string, value string"), "entities").distinct()
    surrogates = distinct_surrogates(found.select("kind", "value").distinct(), key)
    by_text = stored(
        found.join(surrogates, ["kind", "value"]).groupBy("text_id").agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("known")),
        "surrogates-by-text",
    )
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("doc"), "text", text_id.alias("text_id")).join(by_text, "text_id", "left")
    doc_type = rows.schema["doc"].dataType.simpleString()
    return rows.select("doc", "text", "known").mapInArrow(replace, f"doc {doc_type}, text string, replaced bigint")


def documents_with_surrogates(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """The whole ``documents`` table with surrogates in place of personal data.

    Give a secret ``key`` to get the same surrogates in several runs; without one, each run draws its own.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_entities(docs, key or secrets.token_bytes(32)).select("doc.doc_id", "text", "replaced")
