"""Personal data in texts: patterns propose spans, checksums confirm, context adjusts the score.

Each kind of personal data has a pattern that proposes spans, a validator (part ranges, digit
counts, the Luhn or the mod-97 checksum) and a score.  Words just before a span, such as "call"
or "ssn", raise the score; a span is reported when its score reaches ``MIN_SCORE``.  Emails, IP
addresses, payment cards and international phone numbers that pass their validator are always
reported; national phone numbers, social security numbers and secrets such as access tokens only
beside such a word.

Everything runs as column expressions: no shuffle, no Python on the executors, and time linear
in the text.  Patterns use possessive quantifiers and start only at the edge of a run, so long
runs of letters or digits aren't scanned again from each of their characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamtable.llm.text import block_totals, join_totals

MIN_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
#: Matches that may lie in these characters; each has two of them at least.
_CONTEXT_MATCHES = CONTEXT_CHARS // 2
SPAN_TYPE = "array<struct<start:bigint,rank:int,stop:bigint,kind:string,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    total = F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)),
        ),
        F.lit(0).cast("bigint"),
        lambda total, d: total + d,
    )
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international bank account number (letters and digits only) leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise(
            (rest * 100 + F.ascii(c) - 55) % 97
        ),
    )
    return rest == 1


def _ip_valid(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: F.when(F.length(p) <= 3, p.cast("int") <= 255).otherwise(False))


def _card_valid(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(12, 19), luhn_valid(digits)).otherwise(False)


def _looks_random(value: Column) -> Column:
    """Whether a run of characters mixes letters and digits as keys and tokens do, unlike words and names."""
    return value.rlike("[0-9].*[0-9]") & value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= 8)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a cheap pattern without which a text holds no span of the kind; ``context``
    lists words that add ``bonus`` to ``score`` when one stands just before the span.
    """

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    bonus: float = 0.3


KINDS = (
    Kind(
        "email", "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True), 0.7, "mail|contact|write",
    ),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_valid, 0.6, r"\bip\b|address|host|server"),
    Kind("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _card_valid, 0.7, "card|visa|credit|pay"),
    Kind(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        lambda v: mod97_valid(F.replace(v, F.lit(" "), F.lit(""))), 0.7, "iban|account|konto",
    ),
    Kind(
        "local_phone", "[0-9]", r"(?<![0-9+A-Za-z.()-])\(?[0-9]{2,5}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z])",
        lambda v: F.length(_digits(v)).between(8, 12), 0.3, "phone|call|tel|mobile|fax",
    ),
    Kind(
        "ssn", "[0-9]-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda v: F.lit(True), 0.3, "ssn|social security",
    ),
    # A key or token that is assigned or shown right after its name.
    Kind(
        "secret", "[A-Za-z0-9_+/=-]{20}", r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{20,}+=*+",
        _looks_random, 0.3,
        r"(?:token|secret|passw(?:or)?d|credential|(?:api|access|private|auth)[ _-]?key)[a-z_]{0,8}[\"'\s:=>]{1,8}(?:bearer )?$",
    ),
)
#: Kinds reported whenever their validator accepts them.
BASE_KINDS = ("email", "ip", "card", "phone")

# A card number beside another number: the run of both has too many digits to be one card.
_CARD_IN_RUN = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"


def _cards_in_run(run: Column, start: Column, rank: int) -> Column:
    """Valid card numbers that stand whole inside a longer run of numbers."""
    found = F.regexp_extract_all(run, F.lit(_CARD_IN_RUN), F.lit(0))
    gaps = F.split(run, _CARD_IN_RUN, -1)
    placed = F.aggregate(
        found,
        F.struct(start.alias("at"), F.lit(0).alias("i"), F.array().cast(SPAN_TYPE).alias("spans")),
        lambda s, v: F.struct(
            (s["at"] + F.length(F.get(gaps, s["i"])) + F.length(v)).alias("at"),
            (s["i"] + 1).alias("i"),
            F.when(
                _card_valid(v),
                F.array_append(
                    s["spans"],
                    F.struct(
                        (s["at"] + F.length(F.get(gaps, s["i"]))).alias("start"), F.lit(rank).alias("rank"),
                        (s["at"] + F.length(F.get(gaps, s["i"])) + F.length(v)).alias("stop"),
                        F.lit("card").alias("kind"), v.alias("value"), F.lit(0.6).alias("score"),
                    ),
                ),
            ).otherwise(s["spans"]).alias("spans"),
        ),
    )
    return placed["spans"]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii`` and ``pii_base``: the spans of personal data in each text.

    A span is a struct of ``start`` and ``stop`` (code points, end exclusive), ``kind``, ``value``,
    ``score`` and ``rank``, the kind's place in ``KINDS``.  ``pii_base`` holds the spans of
    ``BASE_KINDS`` found by a leftmost, non-overlapping search per kind; ``pii`` holds these, the
    card numbers inside longer runs of numbers, and the other kinds.  Both are sorted by start and
    rank.  NULL and empty texts get empty arrays; other columns stay, except that existing columns
    named ``pii`` or ``pii_base`` are replaced.
    """
    df = docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    none = F.array().cast("array<string>")
    df = df.withColumns(
        {
            f"__found_{k.name}": F.when(
                F.col("__text").rlike(k.needs), F.regexp_extract_all("__text", F.lit(k.pattern), F.lit(0))
            ).otherwise(none)
            for k in KINDS
        }
    )
    # The pieces between the matches give each match's place and, with the matches, the words before it.
    df = df.withColumns(
        {
            f"__gaps_{k.name}": F.when(
                F.size(f"__found_{k.name}") > 0, F.split("__text", k.pattern, -1)
            ).otherwise(none)
            for k in KINDS
        }
    )

    def advance(gaps: str) -> Callable[[Column, Column], Column]:
        return lambda value, i: (F.length(value) + F.length(F.get(gaps, i))).cast("bigint")

    df = df.withColumns(
        {f"__part_{k.name}": block_totals(F.transform(f"__found_{k.name}", advance(f"__gaps_{k.name}"))) for k in KINDS}
    )
    df = df.withColumns({f"__stop_{k.name}": join_totals(F.col(f"__part_{k.name}")) for k in KINDS})

    def ending(gaps: str) -> Callable[[Column, Column], Column]:
        return lambda value, i: F.right(F.concat(F.get(gaps, i), value), F.lit(CONTEXT_CHARS))

    # Each match with the piece before it, as far as it can be context of a later match.
    df = df.withColumns({f"__tail_{k.name}": F.transform(f"__found_{k.name}", ending(f"__gaps_{k.name}")) for k in KINDS})

    def text_before(name: str, i: Column) -> Column:
        gap, first = F.get(f"__gaps_{name}", i), F.greatest(i - _CONTEXT_MATCHES, F.lit(0))
        earlier = F.array_join(F.slice(f"__tail_{name}", first + 1, i - first), "")
        return F.right(F.when(F.length(gap) >= CONTEXT_CHARS, gap).otherwise(F.concat(earlier, gap)), F.lit(CONTEXT_CHARS))

    def candidate(k: Kind, rank: int) -> Callable[[Column, Column], Column]:
        def build(value: Column, i: Column) -> Column:
            stop = F.get(f"__stop_{k.name}", i)
            before = F.lower(text_before(k.name, i))
            score = F.lit(k.score) + F.when(before.rlike(k.context), k.bonus).otherwise(0.0)
            return F.struct(
                (stop - F.length(value)).alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"),
                F.lit(k.name).alias("kind"), value.alias("value"),
                F.when(k.valid(value), score).otherwise(0.0).alias("score"),
            )

        return build

    df = df.withColumns(
        {f"__all_{k.name}": F.transform(f"__found_{k.name}", candidate(k, r)) for r, k in enumerate(KINDS)}
    )
    card_rank = [k.name for k in KINDS].index("card")
    in_runs = F.flatten(
        F.transform(
            F.filter("__all_card", lambda s: (s["score"] == 0) & (F.length(s["value"]) > 13)),
            lambda s: _cards_in_run(s["value"], s["start"], card_rank),
        )
    )

    def accepted(name: str) -> Column:
        return F.filter(f"__all_{name}", lambda s: s["score"] >= MIN_SCORE)

    df = df.withColumn("pii_base", F.array_sort(F.concat(*[accepted(name) for name in BASE_KINDS])))
    others = [accepted(k.name) for k in KINDS if k.name not in BASE_KINDS]
    df = df.withColumn("pii", F.array_sort(F.concat("pii_base", in_runs, *others)))
    return df.drop("__text", *[f"__{part}_{k.name}" for k in KINDS for part in ("found", "gaps", "part", "stop", "tail", "all")])


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))),
        ",",
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in angle brackets, as ``<email>``.

    Spans that overlap are replaced together, from the first start to the last stop, by the kind
    that starts first.  NULL texts stay NULL.
    """
    df = find_personal_data(docs, text)
    parts = F.aggregate(
        F.col("pii"),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, span: F.when(
            span["start"] >= s["at"],
            F.struct(
                span["stop"].alias("at"),
                F.array_append(
                    s["parts"],
                    F.concat(
                        F.substring(F.col(text), (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int")),
                        F.concat(F.lit("<"), span["kind"], F.lit(">")),
                    ),
                ).alias("parts"),
            ),
        ).otherwise(F.struct(F.greatest(s["at"], span["stop"]).alias("at"), s["parts"].alias("parts"))),
        lambda s: F.concat(
            F.array_join(s["parts"], ""), F.substring(F.col(text), (s["at"] + 1).cast("int"), F.lit(2**31 - 1))
        ),
    )
    return df.withColumn(text, F.when(F.size("pii") > 0, parts).otherwise(F.col(text))).select(*docs.columns)
