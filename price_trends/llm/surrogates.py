"""Replace personal data by surrogates of the same kind.

Personal data found in a text (mail addresses, phone, card, bank and social
security numbers, network addresses, secrets, names) is replaced by made-up
data that keeps its kind and format: card numbers keep their check digit, names
their gender and script, everything its letter case and punctuation.

A surrogate follows from a secret key and the entity, so that the same entity
reads the same wherever it stands (coreference).  Surrogates are proposed for
all distinct entities of the corpus and checked for collisions: no two entities
get the same one, and none gets one that is itself an entity of the corpus.
What collides is proposed anew.  Given names need no check, because they are
exchanged within their list.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from price_trends.config import cut_lineage

# Given names by gender and script; common ones that are no everyday words.
GIVEN_NAMES = {
    ("f", "latin"): ("Alice Amélie Ana Anna Barbara Camille Carmen Carolina Charlotte Claudia Elena Elizabeth Emily Emma Francesca "
                     "Hannah Helen Ingrid Isabel Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Marie "
                     "Mary Monika Nathalie Nicole Olivia Patricia Sabine Sandra Sarah Sophie Susan Ursula").split(),
    ("m", "latin"): ("Alejandro Andreas Antonio Carlos Charles Christian Daniel David Diego Edward Fernando François Friedrich George "
                     "Hans Heinrich Henri Jacques James Javier John José Juan Jürgen Klaus Laurent Louis Luis Manuel Matthew Michael "
                     "Miguel Nicolas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang").split(),
    ("f", "cyrillic"): "Анастасия Анна Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    ("m", "cyrillic"): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Михаил Николай Павел Сергей Юрий".split(),
}
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f",
          "Sr": "m", "Sra": "f"}
SYLLABLES = {"latin": "bar ben cal dor fen gar hol kel lan mar nor pel ran sol tam ver wil zan".split(),
             "cyrillic": "бар вел гор дан жар зел кор лан мар нов пет рад сол тар фед хол".split()}
SURNAME_ENDS = {("f", "cyrillic"): "ова", ("m", "cyrillic"): "ов"}
# Domains reserved for examples; no mail reaches them.
SAFE_DOMAINS = ("example.com", "example.net", "example.org")

_GENDER = {name.lower(): kind for kind, names in GIVEN_NAMES.items() for name in names}
_CAPITAL = r"[A-ZÀ-ÖØ-ÞА-Я][\w'’-]+"
# Names have few letters; without a bound, a long word would be read to its end from each of its capitals.
_NAME = r"[A-ZÀ-ÖØ-ÞА-Я][\w'’-]{1,60}"
PATTERNS = {
    # Starts only where a word does: a long one is read once.
    "mail": r"(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+",
    "bank": r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,4})?\b",
    "network": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "hardware": r"\b(?:[\da-fA-F]{2}[:-]){5}[\da-fA-F]{2}\b|\b(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}\b",
    "secret": r"\b(?:[\da-fA-F]{32,}|AKIA[A-Z\d]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,}|eyJ[\w-]{1,4000}\.[\w-]+\.[\w-]+)\b",
    "assigned": r"(?i:\b(?:token|password|passwd|secret|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<value>(?=[^\s\"',;]*\d)[^\s\"',;]{6,})",
    "social": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)"
             r"|(?<![\w+.-])(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .]?\d{2}){4})(?![\w-])",
}
FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Only lines with a digit or an @ are searched, and lines joined to them by a label
# and its value, unless a text has a key or hardware address of letters alone.
HINT = re.compile(r"[\d@]")
LETTERS_ALONE = re.compile(r"AKIA[A-Z]{16}|gh[pousr]_[^\W\d]{30}|sk-(?:[^\W\d]|-){20}|eyJ(?:[^\W\d]|-){1,4000}\.(?:[^\W\d]|-)+\."
                           r"|:(?:[a-fA-F]{1,4}[:-]){4}|-(?:[a-fA-F]{2}[:-]){4}")
NAMES = re.compile(rf"(?<!\w){_NAME}\.?(?: {_NAME})+")
# What tells that capitalised words are a person's name though none of them is listed: a word that
# introduces people, or what people do.  After an article they name something else.
INTRODUCED_BY = set("Author By Contact Customer Dear Doctor Dr Employee Hello Hi Madam Patient Prof Professor Regards Sincerely Sir Student Witness".split())
# Words that begin a sentence before a name.
OPENERS = set("After Also And As Because Before But For Here However If In Later Meanwhile Now On Once Since So Soon Then There Today Tomorrow When While With "
              "Yesterday Yet".split())
BEFORE_PERSON = re.compile(r"\b(?:[Aa]uthor|[Cc]ontact|[Cc]ustomer|[Dd]ear|[Ee]mployee|I am|I'm|[Mm]et|[Nn]ame(?: is|d|:)|[Pp]atient|[Ss]tudent|[Ww]itness"
                           r"|(?:[Ss]igned|[Ww]ritten|[Ii]nterviewed) by|[Rr]egards,|[Ss]incerely,)\s+$")
AFTER_PERSON = re.compile(r",? (?:said|says|wrote|writes|told|asks|asked|replied|lives|works|was born|is married|aged)\b|, \d\d,| \(\d\d\)| <?[\w.+-]+@")
ARTICLES = set("the a an der die das le la les el los".split())
CAPITALISED = re.compile(_CAPITAL)
# A word, and apart from it the 's of a possessive.
NAME_PART = re.compile(r"(\w(?:[\w'’-]*?\w)?)(['’][sS])?['’-]*(?![\w'’-])")
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def mentions(text: str | None) -> Iterator[tuple[int, int, str, str]]:
    """Personal data in a text, in order: start, end, kind and the entity in a form
    that all its spellings share.  Names give one mention for each part, also
    where a part of a name found in the text stands alone."""
    text, found = text or "", []
    for start, end in _searched_parts(text):
        found += map(_entity, FINDER.finditer(text, start, end))
    names = [parts for words in NAMES.finditer(text) if (parts := list(_name_parts(words[0], words.start())) or _introduced(words))]
    if names:
        found += [part for parts in names for part in parts]
        found += _parts_alone(text, names)
    last = 0
    # Of two that start together the longer counts: a mail address may begin with a name.
    for mention in sorted(found, key=lambda m: (m[0], -m[1])):
        if mention[0] >= last:
            yield mention
            last = mention[1]


def _searched_parts(text: str) -> Iterator[tuple[int, int]]:
    """Runs of whole lines outside which there is no personal data but names."""
    if LETTERS_ALONE.search(text):
        yield 0, len(text)
        return
    hint = HINT.search(text)
    while hint:
        start, end = hint.span()
        while (start := text.rfind("\n", 0, start) + 1) and (gap := _label_gap(text, start)):
            start = gap[0]
        while (end := text.find("\n", end)) >= 0 and (gap := _label_gap(text, end)):
            end = gap[1]
        end = len(text) if end < 0 else end
        yield start, end
        hint = HINT.search(text, end)


def _label_gap(text: str, at: int) -> tuple[int, int] | None:
    """The white space around a place, if a = or : beside it may join a label to its value."""
    start = end = at
    while start and text[start - 1].isspace():
        start -= 1
    while end < len(text) and text[end].isspace():
        end += 1
    return (start, end) if 0 < start and end < len(text) and (text[start - 1] in "=:" or text[end] in "=:") else None


def _entity(found: re.Match) -> tuple[int, int, str, str]:
    kind, (start, end) = found.lastgroup, found.span()
    if found["assigned"] is not None:
        kind, (start, end) = "secret", found.span("value")
    plain = found.string[start:end]
    if kind in ("card", "phone", "social"):
        plain = re.sub(r"[^\d+]", "", plain)
    elif kind in ("mail", "hardware"):
        plain = plain.lower()
    elif kind == "bank":
        plain = plain.replace(" ", "")
    return start, end, kind, plain


def _name_parts(words: str, start: int) -> Iterator[tuple[int, int, str, str]]:
    parts, gender, found = list(NAME_PART.finditer(words)), None, False
    for i, part in enumerate(parts):
        name, known = part[1], _GENDER.get(part[1].lower())
        if not gender:
            if i == len(parts) - 1 and not found:
                return
            gender = known[0] if known else TITLES.get(name)
            if not known:
                continue
        yield start + part.start(1), start + part.end(1), f"given {known[0]} {known[1]}" if known else _surname(name, gender), name.lower()
        found = True
        if part[2]:
            # What follows is owned: 'Anna Keller's House'.
            gender = None


def _surname(name: str, gender: str) -> str:
    """Kind of a surname.  Only Cyrillic ones show a gender; others are one name for both."""
    return f"surname {gender} cyrillic" if "а" <= name[-1].lower() <= "я" else "surname any latin"


def _introduced(words: re.Match) -> list[tuple[int, int, str, str]]:
    """A name of two or three parts that only its surroundings show to be one."""
    text, parts = words.string, list(NAME_PART.finditer(words[0]))
    told = parts[0][1] in INTRODUCED_BY
    parts = parts[1:] if told or parts[0][1] in OPENERS else parts
    before = text[max(0, words.start() - 8):words.start()].split()
    if not 2 <= len(parts) <= 3 or parts[0][1].lower() in ARTICLES or (before and before[-1].lower() in ARTICLES):
        return []
    if not (told or BEFORE_PERSON.search(text, max(0, words.start() - 24), words.start()) or AFTER_PERSON.match(text, words.end())):
        return []
    at = words.start()
    return [(at + p.start(1), at + p.end(1), _surname(p[1], "f" if p[1][-1] in "ая" else "m"), p[1].lower()) for p in parts]


def _parts_alone(text: str, names: list[list[tuple[int, int, str, str]]]) -> Iterator[tuple[int, int, str, str]]:
    """Capitalised words elsewhere in the text that are part of one of its names.

    Words that follow a surname may be no names ('John Smith Wins'): those that the
    text also writes in small letters are left out, and so is a next sentence.
    """
    kinds, placed, small = {}, {}, None
    for parts in names:
        end, surnames = None, 0
        for start, stop, kind, name in parts:
            placed[start] = kind, name
            if end is not None and text[end] == ".":
                break
            end = stop
            if kind.startswith("surname"):
                surnames += 1
                if surnames > 1:
                    small = set(re.findall(r"\w+", text)) if small is None else small
                    if name in small:
                        continue
            kinds.setdefault(name, kind)
    for word in CAPITALISED.finditer(text):
        start = word.start()
        if start and (text[start - 1].isalnum() or text[start - 1] == "_"):
            continue
        whole = NAME_PART.match(text, start)
        # 'Smith-led' and 'Smith-Jones' hold the name too.
        pieces = [(start, whole[1])] if whole and whole[1].lower() in kinds else [(start + m.start(), m[0]) for m in re.finditer(r"\w+", word[0])]
        for begin, piece in pieces:
            name = piece.lower()
            if begin in placed:
                # One surname can belong to several people: the one named last is meant.
                if name in kinds:
                    kinds[name] = placed[begin][0]
            elif name in kinds and piece[0].isupper():
                yield begin, begin + len(piece), kinds[name], name


class Surrogates:
    """Proposes surrogates under a secret key."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()
        # Each given name becomes its successor in an order that depends on the key.
        self.given = {}
        for names in GIVEN_NAMES.values():
            ring = sorted((n.lower() for n in names), key=lambda n: self._stream("given", n, 0, 1))
            self.given.update(zip(ring, ring[1:] + ring[:1]))

    def _stream(self, kind: str, entity: str, attempt: int, size: int) -> list[int]:
        """Keyed numbers from 0 to 65535 for one entity."""
        data, counter = b"", 0
        while len(data) < 2 * size:
            data += hashlib.blake2b(f"{kind}\0{attempt}\0{counter}\0{entity}".encode("utf-8", "surrogatepass"), key=self.key).digest()
            counter += 1
        return [int.from_bytes(data[i:i + 2], "big") for i in range(0, 2 * size, 2)]

    def propose(self, kind: str, entity: str, attempt: int) -> str:
        """A surrogate for an entity, in the form that all spellings share."""
        if kind.startswith("given"):
            return self.given[entity]
        # Short formats can run out of free surrogates: late attempts are longer.
        more = max(0, attempt - 9)
        numbers = self._stream(kind, entity, attempt, len(entity) + 8 + more)
        if kind.startswith("surname"):
            _, gender, script = kind.split()
            parts = SYLLABLES[script]
            return "".join(parts[n % len(parts)] for n in numbers[:3 + attempt // 2]) + SURNAME_ENDS.get((gender, script), "")
        if kind == "network":
            return ".".join(str(1 + n % 254) for n in numbers[:4])
        if kind == "mail":
            local, domain = entity.split("@", 1)
            host = self._stream("domain", domain, 0, 5)
            return (f"{_alike(local + more * 'a', numbers)}@{''.join(ALPHABETS[0][n % 26] for n in host[:4])}."
                    f"{SAFE_DOMAINS[host[4] % len(SAFE_DOMAINS)]}")
        made = _alike(entity + more * ("a" if kind == "secret" else entity[-1]), numbers)
        if kind == "phone" and entity[0] == "+":
            return entity[:2] + made[2:]
        if kind == "card":
            made = entity[0] + made[1:]
            return made[:-1] + _digit_like(made[-1], int(made[-1]) - _luhn(made)) if _luhn(entity) == 0 else made
        if kind == "bank":
            rest = made[4:]
            number = int("".join(str(int(c, 36)) for c in rest + entity[:2])) * 100
            check = 98 - number % 97
            return f"{entity[:2]}{_digit_like(entity[2], check // 10)}{_digit_like(entity[3], check)}{rest}"
        return made


def _luhn(digits: str) -> int:
    """What the check digit of a card number is off by."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _digit_like(digit: str, value: int) -> str:
    """The last decimal place of ``value`` in the script of ``digit``."""
    return chr(ord(digit) - unicodedata.decimal(digit) + value % 10)


def _alike(entity: str, numbers: list[int]) -> str:
    """Other letters and digits in the same places; hexadecimal text stays
    hexadecimal, and digits stay in their script."""
    ranges = ("abcdef", "ABCDEF") if re.fullmatch(r"[\da-fA-F:-]+", entity) else ALPHABETS
    return "".join(_digit_like(c, n) if c.isdecimal() else next((r[n % len(r)] for r in ranges if c in r), ALPHABETS[0][n % 26] if c.isalpha() else c)
                   for c, n in zip(entity, numbers))


def _spelled_like(original: str, kind: str, surrogate: str) -> str:
    """Write a surrogate with the punctuation and letter case of the original."""
    if kind in ("card", "phone", "social", "bank"):
        left = iter(surrogate.lstrip("+"))
        return "".join([next(left, "") if c.isalnum() else c for c in original] + [*left])
    if original.isupper() and len(original) > 1:
        return surrogate.upper()
    return surrogate[0].upper() + surrogate[1:] if kind.startswith(("given", "surname")) and original[0].isupper() else surrogate


def replace_mentions(text: str, surrogate_of: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with all personal data replaced, and how many places that were."""
    out, at, count = [], 0, 0
    for start, end, kind, entity in mentions(text):
        out += [text[at:start], _spelled_like(text[start:end], kind, surrogate_of(kind, entity))]
        at, count = end, count + 1
    return "".join([*out, text[at:]]), count


def assign(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``entity``, free of collisions.

    Of entities with one proposal the first in order gets it; the others, and
    those whose proposal is an entity of the corpus, propose again.
    """
    maker = Surrogates(key)

    def propose(attempt: int) -> Callable:
        def scan(batches):
            for batch in batches:
                made = [maker.propose(k, e, attempt) for k, e in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(made, pa.string())], ["kind", "entity", "surrogate"])
        return scan

    schema = "kind string, entity string, surrogate string"
    given = F.col("kind").startswith("given")
    done = entities.where(given).mapInArrow(propose(0), schema)
    taken = entities.select(F.col("entity").alias("surrogate"))
    waiting, attempt = entities.where(~given), 0
    while attempt == 0 or not waiting.isEmpty():
        proposed = cut_lineage(waiting.select("kind", "entity").mapInArrow(propose(attempt), schema))
        free = proposed.join(taken, "surrogate", "left_anti")
        won = cut_lineage(free.groupBy("surrogate").agg(F.min(F.struct("kind", "entity")).alias("e")).select("e.*", "surrogate"))
        done, taken = done.unionByName(won), taken.unionByName(won.select("surrogate"))
        waiting, attempt = cut_lineage(proposed.join(won, ["kind", "entity"], "left_anti")), attempt + 1
    return done


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced under the secret ``key``.

    All columns and rows stay, repeated ones too; ``count`` names a further
    column for the number of places replaced.  Null and empty texts stay as
    they are.  An empty table gives an empty result.  Only texts that hold
    personal data are shuffled, by a hash of the text, to meet their surrogates.
    """
    place, names = docs.columns.index(text), docs.columns
    schema = docs.schema

    def collect(batches):
        for batch in batches:
            found = {(t, kind, entity) for t, value in zip(batch.column(0).to_pylist(), batch.column(1)) for *_, kind, entity in mentions(value.as_py())}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in sorted(found)], kind) for i, kind in
                                              enumerate((pa.int64(), pa.string(), pa.string()))], ["text_key", "kind", "entity"])

    def only(wanted: bool) -> Callable:
        def scan(batches):
            for batch in batches:
                yield batch.filter(pa.array([(next(mentions(t.as_py()), None) is not None) == wanted for t in batch.column(place)], pa.bool_()))
        return scan

    found = cut_lineage(docs.select(F.xxhash64(text).alias("text_key"), text)
                        .mapInArrow(collect, "text_key long, kind string, entity string").distinct())
    surrogates = assign(found.select("kind", "entity").distinct(), key)
    # One row per text, with the surrogates of its own entities.
    known = (found.join(surrogates, ["kind", "entity"]).groupBy("text_key")
             .agg(F.collect_list(F.struct("kind", "entity", "surrogate")).alias("surrogates")))
    touched = docs.mapInArrow(only(True), schema)
    fields = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)]
    joined = (touched.select(F.xxhash64(text).alias("text_key"), *fields).join(known, "text_key")
              .select(*[f"c{i}" for i in range(len(names))], "surrogates"))

    def replace(batches):
        for batch in batches:
            rows = [replace_mentions(t.as_py(), lambda kind, entity, own={(s["kind"], s["entity"]): s["surrogate"] for s in own.as_py()}: own[kind, entity])
                    for t, own in zip(batch.column(place), batch.column(len(names)))]
            columns = list(batch.columns[:len(names)])
            columns[place] = pa.array([r[0] for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([r[1] for r in rows], pa.int32())],
                                             [*(f"c{i}" for i in range(len(names))), "replaced places"])

    numbered = joined.drop("surrogates").withColumn("replaced places", F.lit(0))
    replaced = joined.mapInArrow(replace, numbered.schema).select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "replaced places")
    everything = docs.mapInArrow(only(False), schema).withColumn("replaced places", F.lit(0)).union(replaced)
    return everything.withColumnRenamed("replaced places", count) if count else everything.drop("replaced places")
