"""Personal data in texts: patterns propose spans, checks confirm them, nearby words weigh them.

A pattern alone takes many numbers for personal data. So each kind also has a
check: a card number must pass Luhn's formula, an IBAN its remainder by 97, an
address part its range. What passes gets the kind's own weight as its score,
more if words nearby speak for it ("card", "Telefon") and less if they speak
against it ("version", "invoice"). Kinds that are ``sure`` are reported at any
score; the others, such as phone numbers without a country code, need
``least_score``. Everything is a column expression of the row itself, so no
data moves and no text leaves the JVM.

Defined cases: NULL and empty texts have no spans. Spans are in code points,
``end`` exclusive; spans of one kind never overlap, those of several may. Rows
that repeat are judged alike, one by one.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NEARBY = 40
LEAST_SCORE = 0.5
WORDS_COUNT = 0.3
SPANS = "array<struct<start:int,place:int,end:int,kind:string,score:double>>"

# Prefix sums are taken in blocks, so that a text full of numbers stays cheap.
BLOCK = 64


@dataclasses.dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks.

    ``needs`` is a character that every match holds; texts without it are not
    searched. Patterns match a whole run of characters or nothing and never
    step back into it, which keeps the search linear in the text's length.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    weight: float
    words: str
    against: str = r"version|build|invoice|order no|isbn|part no"
    needs: str = ""
    sure: bool = True


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def address_parts_fit(match: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def luhn_fits(match: Column) -> Column:
    return F.call_function("luhn_check", digits(match))


def phone_length_fits(match: Column) -> Column:
    return F.length(digits(match)).between(10, 15)


def remainder_by_97_is_one(match: Column) -> Column:
    """The IBAN check: first four characters last, letters as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    values = F.transform(
        F.sequence(F.lit(1), F.length(plain)), lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substr(moved, i, F.lit(1))) - 1
    )
    return F.aggregate(values, F.lit(0), lambda total, v: (total * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def always(match: Column) -> Column:
    return F.lit(True)


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        always,
        0.9,
        r"e-?mail|contact|contacto|kontakt|courriel|correo",
        needs="@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        address_parts_fit,
        0.6,
        r"ip|host|server|address|adresse|servidor|serveur|login",
        needs=".",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])",
        luhn_fits,
        0.7,
        r"card|credit|visa|mastercard|carte|karte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        phone_length_fits,
        0.8,
        r"phone|tel|telephone|mobile|call|fax|téléphone|telefon|handy|teléfono|móvil",
        needs="+",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        remainder_by_97_is_one,
        0.9,
        r"iban|account|bank|konto|compte|cuenta",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])(?<![0-9]\x20)\(?0[1-9](?:[\x20()/-]{0,2}+[0-9]){7,10}+(?![\x20.-]?[0-9])",
        always,
        0.3,
        r"phone|tel|telephone|mobile|call|fax|téléphone|telefon|handy|teléfono|móvil",
        needs="0",
        sure=False,
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        always,
        0.4,
        r"ssn|social security",
        needs="-",
        sure=False,
    ),
)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """Each value of an integer array plus all before it."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, v: a + v)

    def within(array: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(array) - 1) / BLOCK).cast("int")), lambda b: total(F.slice(array, b * BLOCK + 1, BLOCK)))
        before = bind(blocks, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))))
        return bind(
            before,
            lambda starts: F.transform(
                array,
                lambda _, i: F.get(starts, F.floor(i / BLOCK).cast("int")) + total(F.slice(array, i - i % BLOCK + 1, i % BLOCK + 1)),
            ),
        )

    return bind(values, within)


def located(matches: Column, gaps: Column, kind: Kind, place: int, least_score: float) -> Column:
    """The matches that hold, as spans. ``gaps`` are the pieces of text around them."""

    def span(match: Column, i: Column, end: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(NEARBY)), F.left(F.get(gaps, i + 1), F.lit(NEARBY))))

        def mentions(words: str) -> Column:
            return near.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(kind.weight) + WORDS_COUNT * (mentions(kind.words) - mentions(kind.against))))
        found = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(place).alias("place"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            F.round(score, 2).alias("score"),
        )
        return F.when(kind.check(match), found)

    ends = running_totals(F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m)))
    spans = bind(ends, lambda e: F.transform(matches, lambda m, i: span(m, i, F.get(e, i))))
    return F.filter(spans, lambda s: s.isNotNull() if kind.sure else s["score"] >= least_score)


def spans_of(text: Column, kind: Kind, place: int, least_score: float) -> Column:
    nothing = F.array().cast(SPANS)
    pattern = F.lit(kind.pattern)
    searched = F.regexp_extract_all(text, pattern, F.lit(0))
    found = F.when(F.contains(text, F.lit(kind.needs)), searched).otherwise(F.array().cast("array<string>"))
    return bind(
        found,
        lambda matches: F.when(F.size(matches) == 0, nothing).otherwise(
            bind(F.split(text, kind.pattern, -1), lambda gaps: located(matches, gaps, kind, place, least_score).cast(SPANS))
        ),
    )


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``start, place, end, kind, score``, by start and
    then by the kind's ``place`` in ``kinds``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    each = [spans_of(text, kind, place, least_score) for place, kind in enumerate(kinds)]
    return docs.select("doc_id", F.array_sort(F.concat(*each)).alias("spans"))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the personal data found in it, counted by kind and listed.

    ``base_sha256`` identifies the email, IP, card and international phone
    spans, which need no nearby words; ``spans`` lists those and all others.
    """
    base = ("email", "ip", "card", "phone")
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    spans = F.col("spans")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
