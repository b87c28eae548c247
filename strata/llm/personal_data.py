"""Personal data in texts: spans proposed by patterns, confirmed by checksums, scored by context.

Patterns are written so that they find the same spans as their plain forms in
time linear in the text: runs are only entered at their start and never given
back.  Positions come from the lengths of the matches and of the pieces between
them, in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: A number of a card, a phone or an account inside a longer run of digits.
CARD_GROUP = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}|3[47][0-9]{2}[\x20-][0-9]{6}[\x20-][0-9]{5})(?![0-9])"
PHONE_GROUP = r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20.-]?[0-9]{2,4}){2,3}(?![0-9])"
LOCAL_PHONE = r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: Length of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
#: An account number of a known country in full length, in one piece or in groups of four.
COUNTRY_IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{(length - 4) // 4}}}"
    + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])"

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban")
#: Characters before and after a match in which context words count, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.3
MIN_SCORE = 0.5


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn check."""
    plain = F.reverse(digits(number))
    total = F.aggregate(F.sequence(F.lit(1), F.length(plain)), F.lit(0), lambda acc, i: acc + F.when(
        i % 2 == 1, F.substring(plain, i, F.lit(1)).cast("int")).otherwise(
        # A doubled digit counts with the sum of its own digits.
        F.substring(F.lit("0246813579"), F.substring(plain, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")))
    return F.length(plain).between(13, 19) & (total % 10 == 0)


def mod_97(number: Column) -> Column:
    """Whether an account number passes the mod-97 check, letters counting 10 to 35."""
    plain = F.replace(number, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda acc, v: F.when(v > 9, (acc * 100 + v) % 97).otherwise((acc * 10 + v) % 97)) == 1


def ip_parts(address: Column) -> Column:
    """Whether all four numbers are at most 255."""
    return F.forall(F.split(address, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def phone_digits(number: Column) -> Column:
    return F.length(digits(number)).between(9, 15)


@dataclass(frozen=True)
class Proposal:
    """A pattern of one kind.  ``trigger``: a cheap test that a text may hold a match;
    ``score``: of a confirmed match without context words."""

    kind: str
    pattern: str
    trigger: str
    confirm: object = None
    score: float = 1.0
    context: str = ""


#: Always reported when confirmed.
BASE = (
    Proposal("email", EMAIL, "@"),
    Proposal("ip", IP, "", ip_parts),
    Proposal("card", CARD, "", luhn),
    Proposal("phone", PHONE, "+", phone_digits),
)
#: Reported where no base span lies, if the score suffices.
FURTHER = (
    Proposal("iban", COUNTRY_IBAN, "", mod_97, 0.8),
    Proposal("card", CARD_GROUP, "", luhn, 0.7),
    Proposal("phone", PHONE_GROUP, "+", phone_digits, 0.6),
    Proposal("phone", LOCAL_PHONE, "", None, 0.3, r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|whatsapp)\b"),
    Proposal("iban", IBAN, "", mod_97, 0.4, r"(?i)\b(?:iban|account|bank|konto|cuenta|compte|transfer|bic|swift)\b"),
)
SPAN = "array<struct<kind:int,start:int,end:int,score:double>>"


def find(text: Column, proposal: Proposal) -> Column:
    """Confirmed spans of a proposal, leftmost first, as ``SPAN``."""
    pattern, kind = F.lit(proposal.pattern), KINDS.index(proposal.kind)
    pairs = F.arrays_zip(F.split(text, proposal.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, 0).alias("match"))
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,match:string>>)").alias("found")),
        lambda acc, p: F.struct(
            (acc["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(acc["found"], F.array(F.struct((acc["at"] + F.length(p["gap"])).alias("start"), p["match"].alias("match"))))
            .alias("found")), lambda acc: acc["found"])
    if proposal.confirm:
        placed = F.filter(placed, lambda s: proposal.confirm(s["match"]))

    def score(s: Column) -> Column:
        if not proposal.context:
            return F.lit(proposal.score)
        first = F.greatest(F.lit(1), s["start"] + 1 - CONTEXT_CHARS)
        before = F.substring(text, first, s["start"] + 1 - first)
        after = F.substring(text, s["start"] + F.length(s["match"]) + 1, F.lit(CONTEXT_CHARS))
        return proposal.score + F.when(F.concat_ws(" ", before, after).rlike(proposal.context), CONTEXT_SCORE).otherwise(0.0)

    spans = F.transform(placed, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["match"])).alias("end"),
        score(s).alias("score")))
    possible = text.contains(proposal.trigger) if proposal.trigger else text.rlike(proposal.pattern)
    return F.when(possible, spans).otherwise(F.array()).cast(SPAN)


def with_spans(docs: DataFrame, text_column: str) -> DataFrame:
    """Add ``__base`` and ``__spans``, both by kind and start, to every row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.withColumns({f"__b{i}": find(text, p) for i, p in enumerate(BASE)}
                             | {f"__f{i}": find(text, p) for i, p in enumerate(FURTHER)})
    found = found.withColumn("__base", F.concat(*[F.col(f"__b{i}") for i in range(len(BASE))]))

    def free(span: Column, taken: Column) -> Column:
        return ~F.exists(taken, lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"]))

    def added(taken: Column, proposed: Column) -> Column:
        return F.concat(taken, F.filter(proposed, lambda s: (s["score"] >= MIN_SCORE) & free(s, taken)))

    spans = F.col("__base")
    for i in range(len(FURTHER)):  # each proposal yields to those before it
        found = found.withColumn(f"__s{i}", added(spans, F.col(f"__f{i}")))
        spans = F.col(f"__s{i}")
    return found.withColumn("__spans", F.array_sort(spans)).select(*docs.columns, "__base", "__spans")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone`` (base spans by kind),
    ``base_sha256`` of their description, and ``spans``, the description of all spans.
    Positions are code points, ends exclusive.  NULL texts count as empty and have
    no spans; repeated rows are searched each; other columns are ignored."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kinds = F.transform("__base", lambda s: s["kind"])
    counts = [(F.size("__base") - F.size(F.array_remove(kinds, KINDS.index(p.kind)))).cast("bigint").alias(f"n_{p.kind}")
              for p in BASE]
    return with_spans(rows, "text").select(
        "doc_id", *counts, F.sha2(describe(F.col("__base")), 256).alias("base_sha256"), describe(F.col("__spans")).alias("spans"))


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    All rows and columns stay; texts without personal data are unchanged."""
    found = with_spans(docs, text_column)
    text, tags = F.col(text_column), F.array(*[F.lit(f"<{k}>") for k in KINDS])
    by_start = F.array_sort(F.transform("__spans", lambda s: F.struct(s["start"], (-s["end"]).alias("back"), s["kind"])))
    done = F.aggregate(
        by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(-s["back"] <= acc["at"], acc).otherwise(F.struct(
            (-s["back"]).alias("at"),
            F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.greatest(F.lit(0), s["start"] - acc["at"])),
                     F.get(tags, s["kind"])).alias("out"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return found.withColumn(text_column, F.when(F.size("__spans") > 0, done).otherwise(text)).select(*docs.columns)
