"""Replace personal data in text by surrogates of the same kind and form.

A surrogate is drawn from a keyed hash of what it replaces, so one person's data gets one surrogate
in every document without a shared table, and nobody without the key can tell which. Different data
gets different surrogates in the whole corpus: numbers are permuted, and surnames and email addresses
are drawn from over 10^16, so that even two of ten million have the same in fewer than one of 100
corpora. IP addresses have only the 2^24 of the private network.
"""

from __future__ import annotations

import hmac
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Titles that announce a name, by the gender they tell (n: none).
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Mlle", "Señora", "Sra", "Srta", "Doña", "Г-жа", "Госпожа", "Κυρία"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Don", "Г-н", "Господин", "Κύριος"],
    "n": ["Dr", "Prof"],
}
#: Sounds that names are made of, by script: beginnings of syllables, vowels and ends of syllables. No end and beginning together are another beginning.
SOUNDS = {
    "latin": ("b c d f g h j k l m n p r s t v w z br dr gr kr tr pl bl fl".split(), "aeiou", ["", "l", "m", "n", "r", "s"]),
    "cyrillic": ("б в г д ж з к л м н п р с т ф х ц ч ш бр др гр кр тр пл бл".split(), "аеиоу", ["", "л", "м", "н", "р", "с"]),
    "greek": ("β γ δ ζ θ κ λ μ ν ξ π ρ σ τ φ χ ψ βρ δρ γρ κρ τρ πλ βλ φλ κλ".split(), "αειου", ["", "λ", "μ", "ν", "ρ", "σ"]),
}
#: Ends of given names by script and gender, and of surnames; Cyrillic surnames get an "а" for women.
GIVEN_ENDS = {("latin", "f"): "a", ("latin", "m"): "o", ("cyrillic", "f"): "а", ("cyrillic", "m"): "ий", ("greek", "f"): "α", ("greek", "m"): "ος"}
SURNAME_ENDS = {"latin": "er", "cyrillic": "ов", "greek": "ου"}
SURNAME_SYLLABLES = 6
#: Invented given names by script and gender.
GIVEN = {(script, gender): [f"{a}{x}{b}{y}{c}{end}".capitalize() for a in SOUNDS[script][0] for x in SOUNDS[script][1] for b in SOUNDS[script][0]
                            for y in SOUNDS[script][1] for c in SOUNDS[script][0][:4]] for (script, gender), end in GIVEN_ENDS.items()}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_UPPER = f"[{''.join(c for c in map(chr, range(1 << 16)) if c.isupper())}]"
#: A capitalised word of two letters or more, also with hyphens and apostrophes but for an "'s" at its end.
_WORD = rf"(?<![^\W_]){_UPPER}(?:[^\W\d_]|(?!['’][sS](?![^\W_]))['’-](?=[^\W\d_]))+"
_INITIALS = rf"(?:(?:{_UPPER}\.-?)+|{_UPPER}(?![^\W_]))"
EMAIL = re.compile(r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)")
NUMBER = re.compile("|".join((
    r"(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))",
    r"(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))",
    r"(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    r"(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|\(\d{2,4}\) ?\d{3}[ .-]?\d{3,5}|\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4})(?!\w))")))
_TITLE, _DEGREE = (rf"(?:{'|'.join(sorted(titles, key=len, reverse=True))})\.?" for titles in (_GENDER, TITLES["n"]))
#: A title, perhaps degrees, and all capitalised words and initials that follow, up to the last whole word.
NAME = re.compile(rf"(?P<name>(?<![^\W_]){_TITLE}(?: {_DEGREE})*(?: (?:{_WORD}|{_INITIALS}))* {_WORD})")
WORD, PART = re.compile(_WORD), re.compile("[^-]+")


def luhn_valid(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _like(model: str, word: str) -> str:
    return word.upper() if model.isupper() and len(model) > 1 else word


def _is_initial(word: str) -> bool:
    return len(word) == 1 or "." in word


def _root(surname: str) -> str:
    """A surname in lower case, the same for women and men."""
    return surname.lower().removesuffix("а")  # Cyrillic


def _mentions(text: str, names: set[str]) -> Iterator[tuple[int, int]]:
    """Where capitalised words of `names` stand in a text, alone or in a compound."""
    for match in WORD.finditer(text):
        whole = match[0].lower() in names
        for part in [match] if whole else PART.finditer(text, *match.span()):
            if part[0].lower() in names and part[0][0].isupper():
                yield part.span()


def _is_personal(match: re.Match) -> bool:
    """What the patterns can't tell: number ranges and check digits."""
    if match.lastgroup == "ip":
        return all(int(part) < 256 for part in match[0].split("."))
    if match.lastgroup == "card":
        return luhn_valid(re.sub(r"\D", "", match[0]))
    return True


def detect(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, in order and without overlaps.

    Names are those after a title, and every other mention of their words.
    """
    matches = list(NAME.finditer(text))
    if "@" in text:
        matches += EMAIL.finditer(text)
    if re.search(r"\d", text):
        matches += NUMBER.finditer(text)
    spans = [(*m.span(), m.lastgroup) for m in matches if _is_personal(m)]
    found = _apart(spans)
    names = set()
    for start, end, kind in found:
        if kind == "name":
            words = [w.lower() for w in _name_words(text[start:end])[1] if not _is_initial(w)]
            names.update(words)
            if _script(words[-1]) == "cyrillic":  # the same family's men and women
                names.update((_root(words[-1]), _root(words[-1]) + "а"))
    if names:
        taken = iter([*found, (len(text), len(text), "")])
        start, end, _ = next(taken)
        for at, to in _mentions(text, names):
            while end <= at:
                start, end, _ = next(taken)
            if to <= start:
                spans.append((at, to, "name"))
        found = _apart(spans)
    return found


def _apart(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans in order, without those that begin within another."""
    found, last = [], 0
    for span in sorted(spans, key=lambda s: s[0]):
        if span[0] >= last:
            found.append(span)
            last = span[1]
    return found


def _name_words(found: str) -> tuple[list[str], list[str]]:
    """Titles and other words of a detected name; a mention without a title has none."""
    words = found.split(" ")
    titles = 1 if len(words) > 1 else 0
    while 0 < titles < len(words) - 1 and words[titles].rstrip(".") in TITLES["n"]:
        titles += 1
    return words[:titles], words[titles:]


@dataclass
class Surrogates:
    """The surrogates of one document. `taken` begins with its real data, in lower case."""

    key: bytes
    taken: set[str]
    given: dict[tuple[str, str], str] = field(default_factory=dict)
    #: What stands for each word of a name, for its mentions without a title.
    words: dict[str, str] = field(default_factory=dict)

    def _draws(self, kind: str, value: str, attempt: int) -> Callable[[int], int]:
        """A function that draws numbers below its argument, the same for the same value."""
        stream, block = b"", 0

        def below(n: int) -> int:
            nonlocal stream, block
            if len(stream) < 4:
                stream += hmac.digest(self.key, f"{kind}\0{value}\0{attempt}\0{block}".encode("utf-8", "surrogatepass"), "sha256")
                block += 1
            number, stream = int.from_bytes(stream[:4], "big"), stream[4:]
            return number % n

        return below

    def get(self, kind: str, value: str, make: Callable[[Callable[[int], int]], str]) -> str:
        """The surrogate of a value, drawn again while it is another's or real.

        Given names are finite: from the 50th draw on, one gets letters at its end.
        """
        if (kind, value) not in self.given:
            for attempt in count():
                below = self._draws(kind, value, attempt)
                drawn = make(below)
                if attempt >= 50 and kind == "given":
                    drawn += "".join(string.ascii_lowercase[below(26)] for _ in range(4))
                if drawn.lower() not in self.taken:
                    break
            self.given[kind, value] = drawn
            self.taken.add(drawn.lower())
        return self.given[kind, value]

    def replace(self, kind: str, found: str) -> str:
        """What stands in place of detected text, in the same format."""
        if kind == "name":
            return self._name(found)
        if kind == "email":
            def address(below: Callable[[int], int]) -> str:
                return self._shaped(found.split("@")[0], below) + f"@mail{below(10**9)}{below(10**9):09}.example." + ("com", "net", "org")[below(3)]

            return self.get(kind, found.lower(), address)
        if kind == "ip":
            return self.get(kind, found, lambda below: f"10.{below(256)}.{below(256)}.{below(256)}")
        digits = re.sub(r"\D", "", found)
        country = len(re.match(r"\+?(\d*)", found)[1]) if kind == "phone" and found[0] == "+" else 0
        country = min(country, 3)

        if kind == "card":
            fresh = digits[0] + self._permuted(kind, digits[1:-1])
            fresh += next(str(d) for d in range(10) if luhn_valid(fresh + str(d)))
        else:
            fresh = digits[:country] + self._permuted(f"{kind} {digits[:country]}", digits[country:])
        drawn = iter(fresh)
        return re.sub(r"\d", lambda _: next(drawn), found)

    def _permuted(self, kind: str, digits: str) -> str:
        """Other digits, different ones for different digits (a Feistel network)."""
        left, right = digits[: len(digits) // 2], digits[len(digits) // 2 :]
        for step in range(8):
            moved = (int(left) + self._draws(f"{kind} {len(digits)}", right, step)(10 ** len(left))) % 10 ** len(left)
            left, right = right, f"{moved:0{len(left)}}"
        return left + right

    @staticmethod
    def _shaped(model: str, below: Callable[[int], int]) -> str:
        return "".join(string.ascii_lowercase[below(26)] if c.isalpha() else str(below(10)) if c.isdigit() else c for c in model)

    def _name(self, found: str) -> str:
        titles, words = _name_words(found)
        if not titles:
            return self._mention(found)
        gender = next((g for t in titles if (g := _GENDER[t.rstrip(".")]) != "n"), "n")
        return " ".join([*titles, *(self._initials(w) if _is_initial(w) else self._given(w, gender) for w in words[:-1]), self._surname(words[-1], gender == "f")])

    def _surname(self, word: str, female: bool) -> str:
        script = _script(word)

        def family(below: Callable[[int], int]) -> str:
            return "".join(part[below(len(part))] for _ in range(SURNAME_SYLLABLES) for part in SOUNDS[script]).capitalize() + SURNAME_ENDS[script]

        drawn = self.get("surname", _root(word), family) + ("а" if script == "cyrillic" and female else "")
        return _like(word, self.words.setdefault(word.lower(), drawn))

    def _given(self, word: str, gender: str) -> str:
        script = _script(word)
        names = GIVEN[script, gender] if gender != "n" else GIVEN[script, "f"] + GIVEN[script, "m"]
        drawn = self.get("given", word.lower(), lambda below: names[below(len(names))])
        self.words.setdefault(word.lower(), drawn)
        return _like(word, drawn)

    def _initials(self, word: str) -> str:
        """Other letters of the same script, different ones for different letters."""

        def other(letter: str) -> str:
            first, size = {"latin": ("A", 26), "cyrillic": ("А", 32), "greek": ("Α", 17)}[_script(letter)]
            step = 1 + self._draws("initial", "", 0)(size - 1)
            return chr(ord(first) + (ord(letter.upper()) - ord(first) + step) % size)

        return "".join(other(c) if c.isalpha() else c for c in word)

    def _mention(self, word: str) -> str:
        """The surrogate that a word of a name has where it stands after a title."""
        if word.lower() in self.words:
            return _like(word, self.words[word.lower()])
        return self._surname(word, word.lower().endswith("а"))


def replace_personal(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and where they stand: start, end (exclusive, in code points of the new text) and kind."""
    found = detect(text)
    if not found:
        return text, []
    real = set()
    for start, end, kind in found:
        value = text[start:end].lower()
        real.update(value.split(" ") if kind == "name" else [value, re.sub(r"\D", "", value)])
    surrogates, out, spans, at, length = Surrogates(key, real), [], [], 0, 0
    for start, end, kind in found:
        if kind == "name" and " " in text[start:end]:  # a name may be mentioned before it stands after a title
            surrogates.replace(kind, text[start:end])
    for start, end, kind in found:
        fresh = surrogates.replace(kind, text[start:end])
        out += [text[at:start], fresh]
        length += start - at
        spans.append({"start": length, "end": length + len(fresh), "kind": kind})
        length, at = length + len(fresh), end
    return "".join(out) + text[at:], spans


def with_surrogates(text: Column, key: str) -> Column:
    """(text, spans) of each text, its personal data replaced: email and IP addresses, payment cards, phone and social security numbers, and names after a title, with every other mention of their words.

    Surrogates keep the form: letters, digits and punctuation of numbers and addresses, valid check
    digits of cards, and gender, script and capitals of names. Equal data gets equal surrogates, in
    all documents with the same `key`, and different data different ones, but for IP addresses in very
    large numbers. A null text stays null, with no spans; text without personal data stays as it is.
    """
    secret = key.encode()

    @F.arrow_udf("struct<text: string, spans: array<struct<start: long, end: long, kind: string>>>")
    def replaced(texts: pa.Array) -> pa.Array:
        pairs = [replace_personal(t, secret) if t is not None else (None, []) for t in texts.to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        return pa.StructArray.from_arrays([pa.array([t for t, _ in pairs], pa.string()), pa.array([s for _, s in pairs], kind)], ["text", "spans"])

    return replaced(text)
