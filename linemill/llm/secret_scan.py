"""Finding secrets in text with a trigram index, so that rules run only where they can match.

Each rule is a regular expression.  What its matches must contain is worked out as a Boolean
query over trigrams: every clause has alternatives, and an alternative needs all its trigrams.
An inverted index lists the documents of each trigram that occurs in a query.  Intersecting the
lists gives the documents in which a rule can match at all, and only there is it tried.  A rule
without any mandatory trigram is tried everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import let
from linemill.llm.storage import stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.  A match counts if its group ``value`` has ``least`` characters."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


#: What stands between the parts of a key: white space, quotes, or line ends written as ``\n``.
_GAP = r"""(?:[\s"'>]|\\[nrt])++"""
#: A private key up to its END line.  Without one before the next BEGIN line, it goes on over header
#: fields and base64 as far as these reach, with a last line that may be short.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:(?:{_GAP}[A-Za-z-]+:[^\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{_GAP}[A-Za-z0-9+/]{{1,15}}+(?:=++|(?![\x20\t]*+[^\s\\\"'])))?+)?+)"
)

RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
]
BASE_KINDS = ["assign", "access", "hex"]

#: A clause has at most so many alternatives; a longer choice ends the literal run instead.
MAX_ALTERNATIVES = 64

Clause = list[frozenset[str]]


def _exact(node: tuple) -> list[str] | None:
    """Every string that a part of a pattern matches, in lower case, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN:
        if all(k is op.LITERAL for k, _ in value):
            return sorted({chr(v).lower() for _, v in value})
        return None
    if kind is op.SUBPATTERN:
        return _exact_all(value[-1])
    if kind is op.BRANCH:
        parts = [_exact_all(part) for part in value[1]]
        return None if None in parts else [s for part in parts for s in part]
    if kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
        once = _exact_all(value[2])
        return None if once is None else ["", *once]
    return None


def _exact_all(nodes) -> list[str] | None:
    found = [""]
    for node in nodes:
        own = _exact(node)
        if own is None or len(found) * len(own) > MAX_ALTERNATIVES:
            return None
        found = [a + b for a in found for b in own]
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """What every match of a pattern contains: each clause needs one of its sets of trigrams.

    Works on lower-case trigrams whatever the pattern's case.  No clause: nothing is mandatory.
    """
    clauses: list[Clause] = []
    run = [""]

    def close() -> None:
        if min(map(len, run)) >= 3:
            clauses.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run])

    for node in _parser.parse(pattern):
        own = _exact(node)
        if own is not None and len(run) * len(own) <= MAX_ALTERNATIVES:
            optional = min(map(len, own)) == 0 and min(map(len, run)) >= 3
            if not optional:
                run = [a + b for a in run for b in own]
                continue
        close()
        run = [""]
    close()
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """Inverted index: a row for each of the trigrams and each document with it, in any case."""
    held = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("_lower"))
    present = F.array_compact(
        F.array(*(F.when(F.col("_lower").contains(t), F.lit(t)) for t in trigrams))
    )
    return held.select("id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Documents in which some rule can match, with the kinds of those rules."""

    def holds(clause: Clause) -> Column:
        options = [
            F.size(F.array_intersect("found", F.array(*map(F.lit, sorted(own))))) == len(own)
            for own in clause
        ]
        return reduce(Column.__or__, options)

    met = [
        F.when(reduce(Column.__and__, map(holds, trigram_query(r.pattern))), F.lit(r.kind))
        for r in rules
    ]
    return (
        index.groupBy("id")
        .agg(F.collect_set("trigram").alias("found"))
        .select("id", F.array_compact(F.array(*met)).alias("kinds"))
        .where(F.size("kinds") > 0)
    )


SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def match_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Places of a rule's matches, leftmost first and without overlap, in code points."""
    pattern = F.lit(rule.pattern)

    def places(matches: Column) -> Column:
        sized = F.arrays_zip(
            F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
            F.transform(matches, F.char_length).alias("size"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.char_length).alias(
                "value"
            ),
        )
        walked = F.aggregate(
            sized,
            F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda done, m: let(
                done["at"] + m["gap"],
                lambda start: F.struct(
                    (start + F.coalesce(m["size"], F.lit(0))).alias("at"),
                    F.when(
                        m["value"] >= rule.least,
                        F.array_append(
                            done["spans"],
                            F.struct(
                                start.alias("start"),
                                F.lit(order).alias("order"),
                                F.lit(rule.kind).alias("kind"),
                                (start + m["size"]).alias("end"),
                            ),
                        ),
                    )
                    .otherwise(done["spans"])
                    .alias("spans"),
                ),
            ),
        )
        return F.when(F.size(matches) > 0, walked["spans"])

    found = let(F.regexp_extract_all(text, pattern, F.lit(0)), places)
    return F.coalesce(found, F.array().cast(SPANS))


def scan_secrets(
    docs: DataFrame,
    rules: list[SecretRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Add ``secrets``: the spans (``start``, ``end``, ``kind``) of all matches, by start and then
    in the order of the rules.

    Null and empty texts have none.  Documents that share an id, or have none, are each scanned
    for what any of them can hold, which finds the same.  Other columns pass through; a column
    named ``secrets`` is replaced.  The list of candidates is sent to every executor if it has
    at most ``max_broadcast_rows`` rows, and joined by a shuffle otherwise.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for c in trigram_query(r.pattern) for s in c for t in s})
    listed = stored(candidates(trigram_index(docs, trigrams, id_col, text_col), indexed), "candidates")
    if listed.count() <= max_broadcast_rows:
        listed = F.broadcast(listed)
    listed = listed.select(F.col("id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    held = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    joined = held.join(listed, F.col("_id").eqNullSafe(F.col("_candidate")), "left")
    text, none = F.coalesce("_text", F.lit("")), F.array().cast(SPANS)
    spans = []
    for order, rule in enumerate(rules):
        own = match_spans(text, rule, order)
        if rule in indexed:
            own = F.when(F.array_contains("_kinds", rule.kind), own).otherwise(none)
        spans.append(own)
    return joined.select("_row.*", F.sort_array(F.concat(*spans)).alias("_secrets")).withColumn(
        "secrets", F.col("_secrets")
    ).drop("_secrets")


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap are replaced as one."""
    done = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask)),
            )
            .otherwise(done["out"])
            .alias("out"),
        ),
    )
    rest = let(done, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.char_length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
