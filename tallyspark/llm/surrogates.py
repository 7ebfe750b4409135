"""Replace personal data by surrogates of the same kind and form.

Each entity found (mail and network addresses, phone, card and account numbers,
keys, passwords, names after a title) is mapped by a keyed permutation of all
values of its form: digits stay digits, vowels vowels, consonants consonants,
letters keep their script and case, separators their place. Each word of a name is
mapped by itself, wherever it stands in a document that has it after a title, and
keeps its last letter, which often marks its gender. A card number stays valid or
invalid.

The same entity gets the same surrogate wherever it occurs, however it is
punctuated, and a permutation gives two entities of one form different ones. A
check over all documents makes sure of that across forms too; if it finds a
collision, everything is mapped again with another tweak of the key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.llm.tables import documents, stored
from tallyspark.llm.textbytes import slices

# Sets of characters that stand in for each other.
ALPHABETS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
    "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "çñ", "ÇÑ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
]
ALPHABET_OF = {c: alphabet for alphabet in ALPHABETS for c in alphabet}
HEX = "0123456789abcdef"
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
LEADING = "23456789"  # digits that an area code or exchange begins with

# Titles before a name.
TITLES = "Mr|Mrs|Ms|Miss|Mister|Dr|Herr|Frau|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme|Господин|Госпожа|Κύριος|Κυρία"

SECRET = re.compile(r"""(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?([^\s"',;]{6,})""")
# Kind, what a text must hold for the pattern to be tried, and the pattern, whose first group is replaced.
PATTERNS = [
    ("mail", "@", re.compile(r"([\w.%+-]{1,64}@[\w-]+(?:\.[\w-]+)+)")),
    ("secret", "=", SECRET),
    ("secret", ":", SECRET),
    ("key", "IA", re.compile(r"\b((?:AKIA|ASIA)[A-Z0-9]{16})\b")),
    ("number", None, re.compile(r"(?<![\w.])((?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|\d{3}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d\d-\d{4})(?![\w-])")),
    ("card", None, re.compile(r"(?<![\w.])(\d(?:[ -]?\d){12,18})(?!\w)")),
    ("address", ".", re.compile(r"(?<![\w.])((?:\d{1,3}\.){3}\d{1,3})(?!\.?\w)")),
    ("hash", None, re.compile(r"\b([0-9a-f]{32,128})\b")),
    ("name", None, re.compile(rf"\b(?:{TITLES})\.?[ \t]((?:[^\W\d_a-z][^\W\d_A-Z]+)(?:[ -][^\W\d_a-z][^\W\d_A-Z]+){{0,2}})")),
]
DIGITS = re.compile(r"\d[\d .()-]{5,}\d|[0-9a-f]{32}")
TITLED = re.compile(rf"\b(?:{TITLES})\b")


def permute(values: list[int], sizes: list[int], key: bytes, back: bool = False) -> list[int]:
    """A keyed permutation of all lists with ``values[i]`` below ``sizes[i]``, or its inverse: each half in turn shifts the other."""
    values, half = list(values), len(values) // 2
    sides = (range(half), range(half, len(values)))
    for turn in range(7, -1, -1) if back else range(8):
        fixed, moved = sides[turn % 2], sides[1 - turn % 2]
        seed = repr((turn, [values[i] for i in fixed], sizes)).encode()
        for n, i in enumerate(moved):
            if n % 8 == 0:
                noise = hashlib.blake2b(seed + bytes([n // 8 % 256]), key=key, digest_size=64).digest()
            shift = int.from_bytes(noise[n % 8 * 8 : n % 8 * 8 + 8], "little")
            values[i] = (values[i] - shift if back else values[i] + shift) % sizes[i]
    return values


def _luhn(digits: str) -> int:
    """What the check digit after ``digits`` would be."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement of one entity; the same for every punctuation of a number."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "address":
        octets = [int(part) for part in entity.split(".")]
        if max(octets) < 256:
            return ".".join(map(str, permute(octets, [256] * 4, key)))
    digits = [i for i, c in enumerate(entity) if c.isdigit()]
    choice: dict[int, str] = {i: ALPHABET_OF[c] for i, c in enumerate(entity) if c in ALPHABET_OF}
    if kind == "mail":
        choice = {i: a for i, a in choice.items() if i < entity.rindex(".")}
    elif kind == "name":
        choice.pop(len(entity) - 1, None)
    elif kind == "hash" or kind == "secret" and set(entity) <= set(HEX):
        choice = dict.fromkeys(range(len(entity)), HEX)
    elif kind == "key":
        choice = dict.fromkeys(range(4, len(entity)), KEY_CHARACTERS)
    elif kind == "card":
        choice = dict.fromkeys(digits[1:-1], ALPHABETS[4])
    elif kind == "number":
        code = re.match(r"\+\d{1,3}(?=\D)", entity)
        digits = [i for i in digits if i >= (code.end() if code else 0)]
        lead = {digits[0], digits[3]} if len(digits) == 10 else set()
        choice = {i: LEADING if i in lead and entity[i] in LEADING else ALPHABETS[4] for i in digits}
    places = sorted(choice)
    out = list(entity)
    sizes = [len(choice[i]) for i in places]
    moved = permute([choice[i].index(entity[i]) for i in places], sizes, key)
    if kind == "name" and moved:
        # Short words have few surrogates; a step between the permutation and its inverse never gives the word itself.
        moved[0] = (moved[0] + 1) % sizes[0]
        moved = permute(moved, sizes, key, back=True)
    for i, value in zip(places, moved):
        out[i] = choice[i][value]
    if kind == "card":
        before, after = ("".join(text[i] for i in digits[:-1]) for text in (entity, out))
        out[digits[-1]] = str((int(entity[digits[-1]]) - _luhn(before) + _luhn(after)) % 10)
    return "".join(out)


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the entities in a text, in order; where two overlap, the kind listed first wins.

    A word of a name found after a title counts wherever it stands in the text, in capitals too.
    """
    numbers, titled = DIGITS.search(text) is not None, TITLED.search(text) is not None
    found: list[tuple[int, int, str]] = []
    names: set[str] = set()
    for kind, needed, pattern in PATTERNS:
        if needed in text if needed else titled if kind == "name" else numbers:
            for match in pattern.finditer(text):
                start, end = match.span(1)
                if all(end <= s or start >= e for s, e, _ in found):
                    if kind == "name":
                        names.update(re.split("[ -]", match[1]))
                    else:
                        found.append((start, end, kind))
    if names:
        words = "|".join(re.escape(form) for name in sorted(names) for form in (name, name.upper()))
        mentions = [match.span() for match in re.finditer(rf"(?<!\w)(?:{words})(?!\w)", text)]
        found += [(start, end, "name") for start, end in mentions if all(end <= s or start >= e for s, e, _ in found)]
    return sorted(found)


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``_entities``: kind, keyed hash and surrogate of each one replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, entities = [], []
            for text in batch.column(batch.schema.get_field_index("text")).to_pylist():
                replaced, parts, last = [], [], 0
                for start, end, kind in find_entities(text or ""):
                    entity = text[start:end]
                    new = surrogate(kind, entity, key)
                    same, plain = ("".join(filter(str.isalnum, t)) if kind in ("number", "card") else t for t in (entity, new))
                    digest = hashlib.blake2b(f"{kind} {same}".encode(), key=key, digest_size=16).hexdigest()
                    replaced.append({"kind": kind, "entity": digest, "surrogate": plain})
                    parts += [text[last:start], new]
                    last = end
                texts.append("".join([*parts, text[last:]]) if parts else text)
                entities.append(replaced)
            columns = [pa.array(texts, pa.string()) if name == "text" else column for name, column in zip(batch.schema.names, batch.columns)]
            shape = pa.list_(pa.struct([(n, pa.string()) for n in ("kind", "entity", "surrogate")]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(entities, shape)], names=[*batch.schema.names, "_entities"])

    docs = docs.drop("_entities")
    added = StructType.fromDDL("_entities array<struct<kind:string,entity:string,surrogate:string>>")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added.fields]))


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, all other columns as they were, and ``_entities``.

    Null and empty texts stay. Entities that differ get surrogates that differ,
    which is checked over all documents.
    """
    attempt = 0
    while True:
        replaced = stored(replace_entities(docs, key + attempt.to_bytes(2, "little")), "surrogates")
        pairs = replaced.select(F.explode("_entities").alias("e")).select("e.kind", "e.entity", "e.surrogate").distinct()
        collisions = pairs.groupBy("kind", "surrogate").count().where("count > 1")
        if collisions.isEmpty():
            return replaced
        attempt += 1


def private_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"change this key for each release") -> DataFrame:
    """Every document with surrogates for personal data, and how many were put in."""
    replaced = with_surrogates(documents(spark, data_dir).select("doc_id", "text"), key)
    return replaced.select("doc_id", "text", F.size("_entities").alias("n_replaced"))
