"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
patterns and checks (number ranges, digit counts, Luhn sums).  Credentials have no
pattern of their own.  Any token with letters and digits may be one, and three
labelers vote on it: its shape, a list of words that name credentials in the text
before it, and an assignment sign right before it.  Expectation-maximisation over the
votes of the whole corpus estimates how far each labeler can be trusted, and from the
chances it gives, a classifier over votes, length and digits is trained that takes the
final decision.

Both run on a table of counts: one row for each combination of votes and features, a
few hundred at most, however large the corpus.  Texts are only touched by Spark
expressions.

Spans are in code points, end exclusive.  NULL and empty texts have no spans, and
repeated rows get equal ones.  A corpus without candidate tokens gets no credentials.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.staging import staged

# A match starts where a run of its first characters starts, or right behind the match
# before it.  Starting inside a run could only repeat the failure of the run's start, at
# a cost that grows with the square of the run's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CREDENTIAL = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}+"
CREDENTIAL_WORDS = (
    "password", "passwort", "passwd", "kennwort", "contraseña", "mot de passe", "token", "secret", "api key", "api_key", "apikey",
    "access key", "private key", "bearer", "pin", "login",
)
#: Characters of the text before a token that the labelers see.
CONTEXT = 24

VOTES = ("by_shape", "by_word", "by_sign")
FEATURES = (*VOTES, "length", "digits")


#: Arrays up to this length are added up element by element, longer ones in blocks of so many, and blocks of blocks.
BLOCK = 32
LEVELS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sums_before(numbers: Column, first: Column, levels: int = LEVELS) -> Column:
    """For every element of an array, ``first`` plus all elements before it.

    An aggregate can only build its result by copying it for every element.  In blocks, it copies a few
    elements each time, so the time stays in proportion to the array's length.
    """
    if not levels:
        start = F.struct(first.alias("sum"), F.expr("CAST(array() AS array<int>)").alias("before"))
        add = lambda done, n: F.struct((done["sum"] + n).alias("sum"), F.concat(done["before"], F.array(done["sum"])).alias("before"))
        return F.aggregate(numbers, start, add, lambda done: done["before"])
    block = lambda i: F.slice(numbers, i * BLOCK + 1, F.lit(BLOCK))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")), block)
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda sum, n: sum + n)
    in_blocks = lambda blocks: F.flatten(
        F.zip_with(blocks, _let(F.transform(blocks, total), lambda sums: _sums_before(sums, first, levels - 1)), lambda numbers, sum: _sums_before(numbers, sum, 0))
    )
    return F.when(F.size(numbers) <= BLOCK, _sums_before(numbers, first, 0)).otherwise(_let(blocks, in_blocks))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right: start, end, the match and the text before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,match:string,before:string>>)")
    # The gaps between matches; the last one has no match behind it.
    gaps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def span(found: Column, before: Column) -> Column:
        start = before + F.char_length(found["gap"])
        end = start + F.char_length(found["match"])
        return F.struct(start.alias("start"), end.alias("end"), found["match"].alias("match"), F.right(found["gap"], F.lit(CONTEXT)).alias("before"))

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda g: F.char_length(g["gap"]) + F.char_length(g["match"]))
        return F.zip_with(found, _let(lengths, lambda n: _sums_before(n, F.lit(0))), span)

    return F.when(text.rlike(pattern), _let(F.filter(gaps, lambda g: g["match"].isNotNull()), placed)).otherwise(none)


def luhn_valid(digits: Column) -> Column:
    """Whether the Luhn sum of a string of digits ends in 0."""

    def value(digit: Column, place: Column) -> Column:
        number = digit.cast("int") * (1 + place % 2)
        return number - F.when(number > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"))


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["match"])


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"))
    if kind == "card":
        return F.char_length(digits).between(16, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _candidate(span: Column) -> Column:
    """A token's place, the labelers' votes on it, and what else the classifier sees of it."""
    match, before = span["match"], F.lower(span["before"])
    size = F.char_length(match)
    digits = F.char_length(F.regexp_replace(match, "[^0-9]", ""))
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        ((size >= 16) & match.rlike("[A-Za-z]") & (digits * 8 >= size)).cast("int").alias("by_shape"),
        before.rlike(rf"(^|[^\p{{L}}])({'|'.join(CREDENTIAL_WORDS)})([^\p{{L}}]|$)").cast("int").alias("by_word"),
        before.rlike(r"""[=:]\s*["']?$""").cast("int").alias("by_sign"),
        F.least(F.floor(size / 8), F.lit(8)).cast("int").alias("length"),
        F.floor(digits * 4 / size).cast("int").alias("digits"),
    )


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the spans of each fixed kind and the tokens that may be credentials."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *PATTERNS, "tokens")]
    fixed = [F.transform(F.filter(matches(text, pattern), _check(kind)), _place).alias(kind) for kind, pattern in PATTERNS.items()]
    return docs.select(*own, *fixed, F.transform(matches(text, CREDENTIAL), _candidate).alias("tokens"))


def labeler_chances(counts: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The chance that a token is a credential for each combination of votes, by expectation-maximisation.

    ``counts`` has every combination with its number of tokens.  A labeler is described
    by how often it votes for credentials and how often for other tokens.
    """
    total = sum(n for _, n in counts)
    share, hit, miss = 0.2, [0.8] * len(VOTES), [0.1] * len(VOTES)
    chances: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _n in counts:
            yes = share * math.prod(h if v else 1 - h for v, h in zip(votes, hit))
            no = (1 - share) * math.prod(m if v else 1 - m for v, m in zip(votes, miss))
            chances[votes] = yes / (yes + no)
        positive = sum(chances[v] * n for v, n in counts)
        # One made-up token of each class and vote keeps every rate between 0 and 1.
        share = (positive + 1) / (total + 2)
        for i in range(len(VOTES)):
            hit[i] = (sum(chances[v] * n for v, n in counts if v[i]) + 1) / (positive + 2)
            miss[i] = (sum((1 - chances[v]) * n for v, n in counts if v[i]) + 1) / (total - positive + 2)
    return chances


def train_classifier(found: DataFrame) -> tuple[float, dict[str, dict[int, float]]]:
    """A starting value and one weight for every value of every feature; a positive sum means a credential."""
    # At most 8 votes x 9 lengths x 5 shares of digits, whatever the size of the corpus.
    rows = found.select(F.inline("tokens")).groupBy(*FEATURES).count().collect()
    votes: dict[tuple[int, ...], int] = {}
    for row in rows:
        key = tuple(row[v] for v in VOTES)
        votes[key] = votes.get(key, 0) + row["count"]
    chances = labeler_chances(list(votes.items()))
    weighted = [(row, chances[tuple(row[v] for v in VOTES)] * row["count"], row["count"]) for row in rows]
    yes, no = sum(y for _, y, _ in weighted) + 1, sum(n - y for _, y, n in weighted) + 1
    weights: dict[str, dict[int, float]] = {}
    for feature in FEATURES:
        values = sorted({row[feature] for row in rows})
        weights[feature] = {
            value: math.log((sum(y for r, y, _ in weighted if r[feature] == value) + 0.5) / yes)
            - math.log((sum(n - y for r, y, n in weighted if r[feature] == value) + 0.5) / no)
            for value in values
        }
    return math.log(yes / no), weights


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with an array of spans (start, end) for each kind; ``credential`` is the learned one.

    Columns named like a kind are replaced.
    """
    found = staged(find_candidates(docs, text_col), "personal-data")
    start, weights = train_classifier(found)

    def accepted(token: Column) -> Column:
        total = F.lit(start)
        for feature, values in weights.items():
            if values:
                total += F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), token[feature])
        overlap = F.exists(F.concat(*PATTERNS), lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))
        return (total > 0) & ~overlap

    learned = F.transform(F.filter("tokens", accepted), _place)
    return found.withColumn("credential", learned).drop("tokens")


def _label(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"])


def _listed(*kinds: str) -> Column:
    """The spans of some kinds as ``kind:start:end``, joined by commas."""
    named = [F.transform(kind, _label(kind)) for kind in kinds]
    return F.array_join(F.concat(*named), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's spans of personal data, counted by kind."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(*PATTERNS).cast("binary"), 256).alias("base_sha256"),
        _listed(*PATTERNS, "credential").alias("spans"),
    )
