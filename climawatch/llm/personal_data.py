"""Personal data in texts: patterns propose spans, checksums confirm them, context sets the score.

Everything runs as Spark expressions. A pattern's matches and the pieces
between them give each span's place, counted in code points. Each pattern is
written so that one pass over the text finds its leftmost matches, however
long a run of word characters or digits is.

Kinds and what confirms them:

* ``email``  by its form
* ``ip``     four parts of at most 255
* ``card``   12 to 19 digits that pass the Luhn check
* ``phone``  ``+`` and 9 to 15 digits
* ``iban``   account numbers of their country's length whose remainder modulo 97 is 1
* ``secret`` 32 or more letters and digits, only next to a word such as "token"

A null or empty text has no spans. Spans of different kinds may overlap;
``redacted`` then covers their union with one placeholder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.sources import tables

SPANS_TYPE = "array<struct<start:int,rank:int,stop:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs``: text without it has no match. ``context``: words whose presence shortly
    before a match adds ``context_score`` to ``score``. Spans under the threshold are dropped.
    ``looks_ahead``: the pattern takes only so many code points, and its first group holds
    them and what follows, in which the span may end earlier.
    """

    name: str
    pattern: str
    score: float
    context: str
    needs: str = ""
    context_score: float = 0.2
    looks_ahead: int = 0


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.8, "mail|contact|write", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.7, "address|host|server|login", needs="."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.8, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, "phone|tel|call|fax|mobile", needs="+"),
    Kind("iban", r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+[A-Za-z0-9]?))[A-Z]{2}[0-9]{2}",
         0.8, "iban|account|bank", looks_ahead=4),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,}+", 0.4, "token|secret|password|passwd|api.?key|credential",
         context_score=0.5),
)
#: Letters and digits of an account number in each country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
#: The first so many kinds are reported whatever their context.
N_BASE = 4
THRESHOLD = 0.7
#: So many code points before a match are searched for context words.
CONTEXT_CHARS = 40
#: Arrays are folded in blocks of so many elements.
BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn check: from the right, every second digit counts double, less 9 if over 9."""
    last_first = F.split(F.reverse(digits), "")
    value = F.transform(
        last_first, lambda d, i: F.when(i % 2 == 1, F.translate(d, "123456789", "246813579")).otherwise(d).cast("int")
    )
    return F.aggregate(value, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The account number check: first four characters last, letters as 10 to 35, remainder 1 modulo 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code == 0, rest).when(code < 58, (rest * 10 + code - 48) % 97).otherwise(
            (rest * 100 + code - 55) % 97)

    return F.aggregate(turned, F.lit(0), step) == 1


def account_number(found: Column) -> Column:
    """The account number at the beginning of a text, null if there is none.

    It ends at a space or with the text. Where the country doesn't fix its length, the longest counts.
    """
    lengths = F.create_map(*[F.lit(x) for pair in ACCOUNT_LENGTHS.items() for x in pair])

    def is_account(start: Column) -> Column:
        length = F.length(F.replace(start, F.lit(" "), F.lit("")))
        fixed = F.try_element_at(lengths, F.substring(start, 1, 2))
        return length.between(15, 34) & (length == F.coalesce(fixed, length)) & ~start.rlike("[a-z]") & passes_mod97(start)

    starts = _bound(F.split(found, " "), lambda words: F.transform(
        F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " ")))
    return F.try_element_at(F.filter(starts, is_account), F.lit(-1))


def _confirmed(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is what it looks like."""
    if kind == "ip":
        return found.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|"
                           r"1[0-9][0-9]|[1-9]?[0-9]|)){3}$")
    if kind == "card":
        digits = _digits(found)
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "secret":
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """Cut an array into arrays of BLOCK elements, at least one."""
    return F.transform(F.sequence(F.lit(0), ((F.size(values) - 1) / BLOCK).cast("int")),
                       lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array what ``combine`` makes of 0 and all numbers before it.

    An array that grows in a fold is copied for each element, so that is done by blocks.
    """

    def before(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, start, lambda done, n: F.struct(
            combine(done["at"], n).alias("at"), F.concat(done["before"], F.array(done["at"])).alias("before"),
        ), lambda done: done["before"])

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, before(totals, F.lit(0)), before))

    return _bound(numbers, lambda known: _bound(_blocks(known), by_block))


def _placed(kind: Kind, rank: int, matches: Column, gaps: Column) -> Column:
    """Give each match its place: the lengths of all gaps and matches before it, summed up."""

    def taken(found: Column) -> Column:
        return F.when(found.isNotNull(), F.lit(kind.looks_ahead) if kind.looks_ahead else F.length(found)).otherwise(0)

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), kind.context_score).otherwise(0.0)
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(pair["whole"])).alias("stop"),
                         F.lit(kind.name).alias("kind"), score.alias("score"))
        return F.when(pair["whole"].isNotNull() & _confirmed(kind.name, pair["whole"]) & (score >= THRESHOLD), found)

    def spans(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + taken(p["found"]))
        return F.filter(F.zip_with(pairs, running(lengths, lambda x, y: x + y), span), lambda s: s.isNotNull())

    def whole(found: Column) -> Column:
        return F.when(found.isNotNull(), account_number(found)) if kind.name == "iban" else found

    return _bound(F.zip_with(gaps, matches, lambda g, m: F.struct(
        g.alias("gap"), m.alias("found"), whole(m).alias("whole"))), spans)


def with_personal_data(texts: DataFrame, column: str = "text", spans: str = "spans") -> DataFrame:
    """Add an array of the personal data in ``column``, by start and then by kind.

    Each span has start, rank (its kind's place in KINDS), stop (exclusive), kind and score.
    """
    text = F.col(f"`{column}`")
    own = [F.col(f"`{c}`") for c in texts.columns if c != spans]
    names = {k.name: (f"{spans}__{k.name}_matches", f"{spans}__{k.name}_gaps") for k in KINDS}
    found = {}
    for k in KINDS:
        matches = F.regexp_extract_all(text, F.lit(k.pattern), F.lit(int(k.looks_ahead > 0)))
        found[k.name] = F.when(F.contains(text, F.lit(k.needs)), matches) if k.needs else matches
    matched = texts.select(*own, *[found[k].alias(m) for k, (m, _) in names.items()])
    cut = matched.select(
        *own, *[F.col(m) for m, _ in names.values()],
        *[F.when(F.size(names[k.name][0]) > 0, F.split(text, k.pattern, -1)).alias(names[k.name][1]) for k in KINDS],
    )
    none = F.from_json(F.lit("[]"), SPANS_TYPE)
    placed = [
        F.when(F.col(names[k.name][1]).isNotNull(), _placed(k, i, *map(F.col, names[k.name]))).otherwise(none)
        for i, k in enumerate(KINDS)
    ]
    return cut.select(*own, F.array_sort(F.concat(*placed)).alias(spans))


def redacted(text: Column, spans: Column) -> Column:
    """Replace what the sorted spans cover by placeholders such as ``[EMAIL]``; overlapping spans get one."""

    def replaced(part: Column) -> Column:
        """The text from the end of what is covered before a block of spans to the end of the block's last gap."""
        first = part[0]["at"]
        return _bound(F.substr(text, first + 1, F.element_at(part, -1)["start"] - first), lambda cut: F.array_join(
            F.transform(part, lambda s: F.concat(
                F.substr(cut, s["at"] - first + 1, s["start"] - s["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""))

    covered = running(F.transform(spans, lambda s: s["stop"]), lambda x, y: F.greatest(x, y))
    placed = F.zip_with(spans, covered, lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
    apart = F.filter(placed, lambda s: s["start"] >= s["at"])
    end = F.array_max(F.transform(spans, lambda s: s["stop"]))
    whole = F.concat(F.array_join(F.transform(_bound(apart, _blocks), replaced), ""), F.substr(text, end + 1))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _is_kind(name: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == name


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the personal data of every document.

    ``base_sha256`` is a digest of the email, ip, card and phone spans.
    """
    documents = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["rank"] < N_BASE)
    counts = [F.size(F.filter(spans, _is_kind(kind.name))).cast("long").alias(f"n_{kind.name}") for kind in KINDS[:N_BASE]]
    return with_personal_data(documents).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """Replace the personal data in each document's text and correct ``n_chars``; all columns stay."""
    spans = "_" * (1 + max(map(len, documents.columns)))  # longer than any column's name
    found = with_personal_data(documents, spans=spans)
    clean = found.withColumn("text", redacted(F.col("text"), F.col(spans))).drop(spans)
    length = F.coalesce(F.length("text"), F.col("n_chars")).cast(documents.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length).select([f"`{c}`" for c in documents.columns])
