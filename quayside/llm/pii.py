"""Personal data and secrets: detection, and surrogates that keep type, format and identity."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.rows import blocks, texts_of
from quayside.workspace import materialize

#: Given names by script and gender; a name's surrogate comes from its own list.
GIVEN_NAMES = {
    ("latin", "f"): "Alice Amelia Camille Carmen Charlotte Claire Emily Emma Hannah Helena Julia Laura Lucia Maria "
                    "Martina Mary Olivia Sarah Sofia Sophie".split(),
    ("latin", "m"): "Alexander Antonio Charles Daniel David Diego Felix Henry James Javier John Lucas Marco Michael "
                    "Paul Peter Pierre Robert Thomas William".split(),
    ("cyrillic", "f"): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
LIST_OF = {name.casefold(): group for group, names in GIVEN_NAMES.items() for name in names}
#: Titles that announce a person's name.
TITLES = ("Mr Mrs Ms Miss Mx Dr Doctor Prof Professor Sir Madam Herr Frau Monsieur Madame Mme Mlle Mademoiselle Señor "
          "Señora Señorita Sr Sra Srta Signor Signora Г-н Г-жа Господин Госпожа Доктор Профессор").split()
SYLLABLES = {"latin": "ba be bo da do fa fe ga ka ke la le lo ma mi mo na ni no pa pe ra ri ro sa se ta ti va vo",
             "cyrillic": "ба бе бо ва ве га да де ка ко ла ле ло ма ми мо на ни но па пе ра ри ро са се та ти ту фа"}

#: What comes right before a person's full name, or right after it.
BEFORE_NAME = ("Dear ", "name is ", "named ", "Name: ", "Contact ", "contact ", "Author: ", "author ", "Signed, ", "Signed: ",
               "Regards, ", "regards, ", "Sincerely, ", "sincerely, ", "Attn: ", "I am ", "colleague ", "neighbour ")
AFTER_NAME = re.compile(r" (?:said|says|wrote|writes|told|asked|replied|emailed|phoned|lives|was born)(?!\w)"
                        r"|[ ,:(<]{1,3}(?:(?:email|e-mail|phone|tel\.?|mobile):? )?[\w.+-]+@|[ ,:(<]{1,3}(?:phone|tel|mobile)(?!\w)")

CAPITALIZED = r"[A-ZÀ-ÖØ-ÞА-Я][^\W\d_]+(?:['’-][^\W\d_]+)*"
GIVEN = "|".join(sorted((n for names in GIVEN_NAMES.values() for n in names), key=len, reverse=True))
CALLED = "|".join(sorted(TITLES, key=len, reverse=True))
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])",
    "ip": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.[0-9])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.])[0-9]{4}(?P<gap>[ -]?)[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{1,7}(?!\w)",
    "id_number": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)"
             r"|(?<!\w)\+[0-9](?:[ ./()-]{0,2}[0-9]){7,14}(?!\w)"  # international, however grouped
             r"|(?<![\w.+-])(?:0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})"  # 06 12 34 56 78
             r"|(?:\(0[1-9][0-9]{1,3}\)|0[1-9][0-9]{1,3})[ /-](?:[0-9]{3,4}[ -][0-9]{3,4}|[0-9]{6,8})"  # 020 7946 0958
             r"|[6-9][0-9]{2}(?: [0-9]{2}){3}"  # 612 34 56 78
             r"|8[ -]?(?:\([0-9]{3}\)|[0-9]{3})[ -]?[0-9]{3}[ -][0-9]{2}[ -][0-9]{2})(?![\w-])",  # 8 (495) 123-45-67
    "person": rf"(?<!\w)(?:(?:(?:{CALLED})\.? )+{CAPITALIZED}(?: {CAPITALIZED})?|(?:{GIVEN}) {CAPITALIZED})",
}
#: A capitalized word before another one. It starts with a letter, not with a look back, which makes the search fast.
PAIR = re.compile(rf"[A-ZÀ-ÖØ-ÞА-Я](?<!\w.)[^\W\d_]+(?:['’-][^\W\d_]+)*(?= ({CAPITALIZED}))")
NAME = re.compile(rf"(?<!\w){CAPITALIZED}")
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Any text with an entity has a digit, an @, or one of these words; most texts have none and need no closer look.
DIGIT = re.compile("[0-9@]")
UPPER_WORD = re.compile(r"[A-ZÀ-ÖØ-ÞА-Я](?<!\w.)[^\W\d_]*")
HINTS = {UPPER_WORD.match(n)[0] for n in [*TITLES, *(n for names in GIVEN_NAMES.values() for n in names)]}


def may_hold_entity(text: str) -> bool:
    return DIGIT.search(text) is not None or not HINTS.isdisjoint(UPPER_WORD.findall(text))


def _names(text: str, start: int, end: int) -> Iterator[tuple[int, int, str, str]]:
    """The capitalized words in a part of a text as units, without titles and a genitive's ending."""
    for part in NAME.finditer(text, start, end):
        written = re.sub("['’][sS]$", "", part[0])
        word = written.casefold()
        if written in TITLES:
            continue
        if word in LIST_OF:
            kind = "given_name"
        else:
            kind, word = "last_name", re.sub("(?<=[оеи][вн])а$", "", word)
        yield part.start(), part.start() + len(written), kind, word


def units(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and identity of all that a text needs surrogates for.

    A person is found by a title or a listed given name before the name, or by two capitalized words where a name
    is due: after "Dear" or "my name is", before "said" or an address, for instance. Each part of the
    name is a unit of its own, and so is every other mention of that part in the text.
    Ways to write one number share its identity.
    """
    found, persons = [], set()
    for m in ENTITY.finditer(text) if may_hold_entity(text) else ():
        kind = m.lastgroup if m.lastgroup != "gap" else "card"
        if kind == "person":
            names = list(_names(text, *m.span()))
            found += names
            persons.update(name[2:] for name in names)
        else:
            same = m[0].lower() if kind == "email" else m[0] if kind == "ip" else "".join(filter(str.isalnum, m[0]))
            found.append((m.start(), m.end(), kind, same))
    for m in PAIR.finditer(text):
        if text.endswith(BEFORE_NAME, 0, m.start()) or AFTER_NAME.match(text, m.end(1)):
            persons.update(name[2:] for name in _names(text, m.start(), m.end(1)))
    if persons:
        gaps = zip([0, *(end for _, end, *_ in found)], [*(start for start, *_ in found), len(text)])
        found += [name for gap in gaps for name in _names(text, *gap) if name[2:] in persons]
        found.sort()
    return found


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, identity: str, key: bytes, attempt: int = 0) -> str:
    """The identity that takes the place of ``identity``: same type, length and kind of signs.

    It depends on the secret ``key`` alone; another ``attempt`` gives another one.
    """
    rng = Random(hmac.new(key, f"{kind}\0{attempt}\0{identity}".encode(), hashlib.sha256).digest())
    other = lambda text: "".join(
        rng.choice("0123456789") if c.isdigit() else rng.choice("abcdef" if kind == "secret" and c in "abcdef" else
        "ABCDEF" if kind == "secret" and c in "ABCDEF" else "abcdefghijklmnopqrstuvwxyz" if c.islower() else
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isalpha() else c for c in text)
    if kind == "given_name":  # the next one in a keyed order of the name's own list, so never the name itself
        names = [n.casefold() for n in GIVEN_NAMES[LIST_OF[identity]]]
        order = sorted(names, key=lambda n: hmac.new(key, n.encode(), hashlib.sha256).digest())
        return order[(order.index(identity) + 1) % len(order)]
    if kind == "last_name":
        script = "cyrillic" if re.search("[а-я]", identity) else "latin"
        # names get longer with each attempt, so there are always enough
        return "".join(rng.choices(SYLLABLES[script].split(), k=4 + attempt)) + ("ов" if script == "cyrillic" else "")
    if kind == "email":
        local, _, domain = identity.rpartition("@")
        host, _, top = domain.rpartition(".")
        named = Random(hmac.new(key, host.encode(), hashlib.sha256).digest())
        return f"{other(local + 'a' * attempt)}@{''.join(named.choice('abcdefghijklmnopqrstuvwxyz') if c.isalpha() else c for c in host)}.{top}"
    if kind == "ip":
        return ".".join(str(rng.randint(1, 254)) for _ in range(4))
    if kind == "card":  # a valid number stays valid
        body = identity[0] + other(identity[1:-1])
        wanted = _luhn(identity)
        return next(body + d for d in "0123456789" if _luhn(body + d) == wanted)
    if kind == "iban":
        body = other(identity[4:])
        rest = int("".join(str(int(c, 36)) for c in f"{body}{identity[:2]}00")) % 97
        return f"{identity[:2]}{98 - rest:02d}{body}"
    if kind == "phone" and len(identity) > 10:  # the country stays
        return identity[:-10] + other(identity[-10:])
    return other(identity)


def _dress(written: str, kind: str, new: str) -> str:
    """``new`` with the signs between letters and digits, and the case, of ``written``."""
    if kind in ("given_name", "last_name"):
        if kind == "last_name" and re.search("[оеи][вн]а$", written.casefold()):
            new += "а"
        return new.upper() if written.isupper() else new.capitalize()
    if kind in ("email", "ip"):
        return new
    signs = iter(new)
    return "".join(next(signs) if c.isalnum() else c for c in written)


def resolve(identities: DataFrame, make: Callable[[str, str, int], str]) -> DataFrame:
    """Find surrogates that two identities share, and try others until all differ.

    ``identities`` has ``kind`` and ``identity``, each pair once. Returns ``kind``,
    ``identity`` and ``attempt`` of those that need another attempt than the first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([make(*r) for r in rows], type=pa.string())],
                                             names=["kind", "identity", "attempt", "made"])

    schema = "kind string, identity string, attempt int, made string"
    state = materialize(identities.select("kind", "identity", F.lit(0).alias("attempt")).mapInArrow(run, schema))
    while True:
        owner = state.groupBy("kind", "made").agg(
            F.min(F.struct("attempt", "identity")).alias("owner"), F.count("*").alias("n")).where("n > 1")
        clash = state.join(owner, ["kind", "made"]).where("identity <> owner.identity")
        again = materialize(clash.select("kind", "identity", (F.col("attempt") + 1).alias("attempt"))
                            .mapInArrow(run, schema))
        if again.isEmpty():
            return state.where("attempt > 0").select("kind", "identity", "attempt")
        state = materialize(state.join(again, ["kind", "identity"], "left_anti").unionByName(again))


def replace_personal_data(df: DataFrame, key: str, text: str = "text", entities: str = "entities") -> DataFrame:
    """Give every entity in the texts its surrogate, the same one wherever it occurs.

    ``key`` is secret: without it, surrogates cannot be traced. Texts without entities,
    null ones included, stay as they are. ``entities`` lists kind, start and end (in the
    text as it was, from 0) and surrogate; it replaces a column of that name. Distinct
    entities have distinct surrogates: those that collide, over all texts, get new ones.

    Not detected are persons whom a text never names with one of ``TITLES``, after one of ``GIVEN_NAMES``,
    or in full next to one of ``BEFORE_NAME`` or ``AFTER_NAME``, names in other scripts than Latin and Cyrillic, and phone numbers of
    nine digits in groups of three, which look like any large number.
    """
    secret = key.encode()
    kept = [c for c in df.columns if c != entities]
    mark_of = "_" * (1 + max(map(len, df.columns)))  # longer than any column's name, so that none is like it
    row_name, units_name, again_name = (mark_of + n for n in ("row", "units", "again"))
    source = df.select(*[f"`{c}`" for c in kept])
    unit = T.StructType([T.StructField("kind", T.StringType()), T.StructField("identity", T.StringType())])
    marked_schema = T.StructType([*source.schema.fields, T.StructField(units_name, T.ArrayType(unit))])
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("end", T.IntegerType()), T.StructField("surrogate", T.StringType())]))
    out_schema = T.StructType([*source.schema.fields, T.StructField(entities, span)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            found = [units(t) for t in texts_of(batch, text)]
            which = pa.array([i for i, u in enumerate(found) if u], type=pa.int64())
            if len(which):
                lists = pa.array([[{"kind": k, "identity": i} for k, i in sorted({x[2:] for x in u})] for u in found if u],
                                 type=to_arrow_type(marked_schema[units_name].dataType))
                yield pa.RecordBatch.from_arrays([*batch.take(which).columns, lists], names=marked_schema.names)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            which = pa.array([i for i, t in enumerate(texts_of(batch, text)) if not units(t)], type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.take(which).columns, pa.array([[]] * len(which), type=to_arrow_type(span))], names=out_schema.names)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            texts, spans = [], []
            for t, again in zip(texts_of(batch, text), batch.column(batch.num_columns - 1).to_pylist()):
                attempts = {(a["kind"], a["identity"]): a["attempt"] for a in again or ()}
                parts, here, at = [], [], 0
                for start, end, kind, same in units(t):
                    new = _dress(t[start:end], kind, surrogate(kind, same, secret, attempts.get((kind, same), 0)))
                    parts += [t[at:start], new]
                    here.append({"kind": kind, "start": start, "end": end, "surrogate": new})
                    at = end
                texts.append("".join([*parts, t[at:]]))
                spans.append(here)
            columns = [pa.array(texts, type=pa.string()) if n == text else batch.column(i) for i, n in enumerate(kept)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, type=to_arrow_type(span))], names=out_schema.names)

    marked = materialize(source.mapInArrow(mark, marked_schema).withColumn(row_name, F.monotonically_increasing_id()))
    each = marked.select(F.col(row_name).alias("row"), F.explode(units_name).alias("unit")).select("row", "unit.*")
    again = resolve(each.select("kind", "identity").distinct(), lambda k, i, n: surrogate(k, i, secret, n))
    again = each.join(again, ["kind", "identity"]).groupBy(F.col("row").alias(row_name)).agg(
        F.collect_list(F.struct("kind", "identity", "attempt")).alias(again_name))
    changed = marked.join(again, row_name, "left").select(*[f"`{c}`" for c in kept], again_name).mapInArrow(rewrite, out_schema)
    return source.mapInArrow(clean, out_schema).unionByName(changed)
