"""Private details in documents, replaced by surrogates of the same kind and format.

Each detail is turned into a number among all details of its format, and a secret key
moves that number to another place. The move is one to one and has no fixed point, so
two persons never share a surrogate, nobody keeps their own, and a detail gets the same
surrogate in every document, without a table of what was replaced. Given names move
between two lists with the same script and gender.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.texts import read_documents, slices, texts_of

# Given names by script and gender: those of one list replace those of the other, which has as many. No name is in two lists.
GIVEN_NAMES = {
    ("latin", "female"): ("Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Maria Anna Laura Julia Sophie Marie "
                          "Carmen Lucia Ursula Claire", "Alice Beatrice Celia Dorothy Edith Frances Gloria Harriet Irene Josephine Katrina "
                          "Lydia Miriam Natalie Olivia Paula Ramona Sylvia Theresa Vera"),
    ("latin", "male"): ("James Robert John Michael David William Richard Joseph Thomas Charles Hans Peter Pierre Jean Carlos Juan Jose "
                        "Stefan Paul Daniel", "Albert Bernard Conrad Dennis Edgar Felix Gerard Harold Isaac Jacob Kevin Leonard Martin "
                        "Norman Oscar Philip Raymond Samuel Theodore Victor"),
    ("cyrillic", "female"): ("Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана", "Вера Галина Дарья Зоя Лариса Нина Полина Юлия"),
    ("cyrillic", "male"): ("Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай", "Борис Виктор Глеб Егор Кирилл Максим Олег Юрий"),
}

# Titles before a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split()

# Signs that may take each other's place. A sign in no group stays.
DIGITS, HEX, CAPITALS_AND_DIGITS = "0123456789", "0123456789abcdef", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя")
SOUNDS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ")

PATTERNS = re.compile(r"""
    (?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<access_key>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b)
  | (?i:password|passwd|pwd|secret|token|api[_-]?key)["']?[ \t]*[=:][ \t]*["']?(?P<secret>[^\s"']{6,})
  | (?P<address>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))
  | (?P<account>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
  | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<card>(?<![\w.+-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-]))
  | (?P<phone>(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])|(?<![\w.+-])\+\d{8,15}(?!\w))
""", re.X)
# A title or a given name, and the one or two capitalised words after it. These are only looked at, so that one of them can begin the next match.
CAPITALISED = rf"(?!(?:{'|'.join(TITLES)})\b)([A-ZÀ-ÞА-Я][a-zß-ÿа-я'-]+)"
NAME = re.compile(rf"(?=[A-ZÀ-ÞА-Я])\b(?:(?P<title>{'|'.join(TITLES)})\b\.?|"
                  rf"(?P<given>{'|'.join(n for lists in GIVEN_NAMES.values() for names in lists for n in names.split())})\b)"
                  rf"(?=\ {CAPITALISED}(?:\ {CAPITALISED})?)")


@dataclass
class Surrogates:
    """One-to-one replacements under a secret key."""

    key: bytes

    def _mix(self, number: int, bits: int, about: str, steps: Iterable[int]) -> int:
        """A keyed permutation of the numbers of twice ``bits`` bits: halves are mixed in turn."""
        mask = (1 << bits) - 1
        left, right = number >> bits, number & mask
        for step in steps:
            source = right if step % 2 == 0 else left
            drawn = hashlib.blake2b(f"{step}|{about}|{source}".encode(), key=self.key[:64], digest_size=-(-bits // 8)).digest()
            if step % 2 == 0:
                left ^= int.from_bytes(drawn, "big") & mask
            else:
                right ^= int.from_bytes(drawn, "big") & mask
        return left << bits | right

    def move(self, number: int, size: int, about: str) -> int:
        """Another number below ``size``; different numbers move to different places."""
        if size < 2:
            return number
        bits = max(1, -(-(size - 1).bit_length() // 2))

        def walk(value: int, steps: tuple[int, ...]) -> int:
            value = self._mix(value, bits, about, steps)
            while value >= size:
                value = self._mix(value, bits, about, steps)
            return value

        return walk((walk(number, (0, 1, 2, 3, 4, 5)) + 1) % size, (5, 4, 3, 2, 1, 0))

    def signs(self, text: str, groups: Iterable[str], about: str, fits: Callable[[str], bool] = lambda text: True) -> str:
        """Replace the signs of each group by others of the group; case, all other signs and ``fits`` stay as they are."""
        lower = text if any(g != g.lower() for g in groups) else text.lower()
        chosen = [next((g for g in groups if sign in g), sign) for sign in lower]
        wanted = fits(lower)
        while True:
            number, size = 0, 1
            for sign, group in zip(lower, chosen):
                number, size = number * len(group) + group.index(sign), size * len(group)
            number, new = self.move(number, size, f"{about}|{'|'.join(chosen)}"), []
            for group in reversed(chosen):
                number, place = divmod(number, len(group))
                new.append(group[place])
            lower = "".join(reversed(new))
            if fits(lower) == wanted:
                return "".join(n.upper() if t != t.lower() else n for t, n in zip(text, lower))

    def digits(self, text: str, keep: int, about: str, fits: Callable[[str], bool] = lambda digits: True) -> str:
        """Replace the digits after the first ``keep``, wherever they stand among separators."""
        old = "".join(re.findall(r"\d", text))
        new = iter(old[:keep] + self.signs(old[keep:], (DIGITS,), about, fits))
        return re.sub(r"\d", lambda _: next(new), text)

    def replace(self, kind: str, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        if kind == "email":
            head, _, end = text.rpartition(".")
            return f"{self.signs(head, (DIGITS, *LETTERS), kind)}.{end}"
        if kind == "access_key":
            return text[:4] + self.signs(text[4:], (CAPITALS_AND_DIGITS,), kind)
        if kind == "secret":
            if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
                new = self.signs(text.lower(), (HEX,), kind)
                return new if text == text.lower() else new.upper()
            return self.signs(text, (DIGITS, *LETTERS), kind)
        if kind == "address":
            number = 0
            for part in text.split("."):
                number = number << 8 | int(part)
            public, new = _is_public(number), self.move(number, 1 << 32, kind)
            while _is_public(new) != public:
                new = self.move(new, 1 << 32, kind)
            return ".".join(str(new >> shift & 255) for shift in (24, 16, 8, 0))
        if kind == "account":
            return text[:2] + self.signs(text[2:], (DIGITS, CAPITALS_AND_DIGITS[10:]), kind)
        if kind == "card":  # the first digit names the issuer; the last one keeps the checksum right, or as wrong as it was
            body = self.signs(digits[1:-1], (DIGITS,), f"{kind}{digits[0]}")
            last = (_checksum(digits) - _checksum(f"{digits[0]}{body}0")) % 10
            new = iter(f"{digits[0]}{body}{last}")
            return re.sub(r"\d", lambda _: next(new), text)
        if kind == "phone":  # the national number moves alike with and without its country code
            return self.digits(text, max(0, len(digits) - 10), kind, lambda d: d[0] not in "01")
        return self.digits(text, 0, kind)

    def given_name(self, name: str) -> str | None:
        for (script, gender), (first, second) in GIVEN_NAMES.items():
            for known, others in ((first.split(), second.split()), (second.split(), first.split())):
                if name in known:
                    return others[self.move(known.index(name), len(known), f"{script} {gender}")]
        return None

    def of_text(self, text: str) -> tuple[str, list[dict]]:
        """The text with surrogates, and their kinds and places in it."""
        found: list[tuple[int, int, str, str]] = []
        if re.search(r"[\d@=:]|AKIA|ASIA", text):
            for match in PATTERNS.finditer(text):
                kind = match.lastgroup
                if kind != "address" or all(int(part) < 256 for part in match[0].split(".")):
                    found.append((*match.span(kind), kind, self.replace(kind, match[kind])))
        names = self._names(text)
        if names:
            for match in re.finditer(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b", text):
                if not any(a < match.end() and match.start() < b for a, b, _, _ in found):
                    found.append((match.start(), match.end(), "name", names[match[0]]))
        parts, places, last, length = [], [], 0, 0
        for start, end, kind, new in sorted(found):
            parts += [text[last:start], new]
            length += start - last
            places.append({"kind": kind, "start": length, "end": length + len(new)})
            length, last = length + len(new), end
        return "".join([*parts, text[last:]]), places

    def _names(self, text: str) -> dict[str, str]:
        """Names of persons in a text: after a title, or a known given name with a family name. Later mentions count too."""
        names: dict[str, str] = {}
        for match in NAME.finditer(text):
            title, given, first, last = match.groups()
            for part in (first, last) if title else (given, first):
                if part:
                    names[part] = self.given_name(part) or self.signs(part, SOUNDS, "name")
        return names


def _is_public(address: int) -> bool:
    return 0 < address >> 24 < 224 and address >> 24 not in (10, 127)


def _checksum(digits: str) -> int:
    """The Luhn sum modulo ten: zero for a valid card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def replace_private_details(docs: DataFrame, key: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with surrogates: their id, ``text``, ``n_entities`` and ``entities`` (kind and place in the new text).

    The key is a secret: who has it can undo the replacements. A missing text stays
    missing, and text without private details is unchanged. Rows are treated one by one:
    repeated rows and missing ids come back as they are, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(key)
    places = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(shared.value)
        for batch in slices(batches):
            new = [surrogates.of_text(t) for t in texts_of(batch)]
            texts = [None if old is None else t for old, (t, _) in zip(batch.column(1).to_pylist(), new)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array([len(p) for _, p in new], pa.int32()),
                 pa.array([p for _, p in new], places)], names=[id_column, "text", "n_entities", "entities"])

    rows = docs.select(F.col(id_column), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, text string, n_entities int, "
                                "entities array<struct<kind: string, start: int, end: int>>")


def documents_with_surrogates(spark: SparkSession, folder: str, key: bytes = b"choose a secret of your own") -> DataFrame:
    """Every document with its private details replaced."""
    return replace_private_details(read_documents(spark, folder), key)
