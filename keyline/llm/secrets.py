"""Secrets in texts: known shapes, and strings too random to be words.

A long string of letters and digits is put to a battery of tests in the encoding it seems to use.  A
chi-squared test compares its characters with a uniform alphabet: the text hypothesis expects an excess that
grows with the length, so that a longer secret gives stronger evidence.  False discoveries are limited over
all strings of a document (Benjamini and Hochberg).  A string also has to pass as random in a runs test and
in a test of serial correlation, which keeps out ordered and repeated patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.staging import read_documents

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
# Whole runs of the characters, so a minimum in the pattern drops the same matches as a later test.
SHAPES = {"access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabet and excess of squared character shares (times its size, less 1) in codes that people write, by encoding.
ENCODINGS = {
    # Hyphens may divide it, as in UUIDs, and don't count.
    "hex": (r"^(?=.*[0-9])(?=.*[a-fA-F])(?=(-*[0-9a-fA-F]){20})([0-9a-f-]+|[0-9A-F-]+)$", "0123456789abcdef", 2.0),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 2.0),
    "upper36": (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 2.0),
    "lower36": (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 2.0),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
}
FALSE_DISCOVERY_RATE = 0.01
MOST_DEVIATION = 3.3

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column, Column], Column] | None = None) -> Column:
    """Spans of a pattern's leftmost matches, in code points; ``keep(match, k)`` may drop some."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + piece["length"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(
            piece["keep"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def located(matches: Column) -> Column:
        # What stands between the matches gives their places.
        pieces = F.zip_with(
            F.transform(matches, lambda match, k: F.struct(
                F.length(match).alias("length"), (keep(match, k) if keep else F.lit(True)).alias("keep"))),
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
            lambda match, gap: F.struct(
                F.length(gap).alias("gap"), match["length"].alias("length"), match["keep"].alias("keep")))
        return F.aggregate(pieces, start, add)["spans"]

    return _bound(matches, lambda matches: F.when(F.size(matches) > 0, located(matches))
                  .otherwise(F.array().cast(SPANS)))


def _assignments(text: Column) -> Column:
    found = _bound(F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2)), lambda values: _spans(
        text, ASSIGNMENT, "assign", lambda match, k: F.length(F.get(values, k)) >= ASSIGNED_LENGTH))
    return F.when(text.rlike(ASSIGNMENT), found).otherwise(F.array().cast(SPANS))


def _normal_cdf(z: Column) -> Column:
    """Normal distribution function (Abramowitz and Stegun 26.2.17, error below 1e-7)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    tail = F.exp(-z * z / 2) * 0.3989422804014327 * t * (
        0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.when(z < 0, tail).otherwise(1 - tail)


def _text_chance(candidate: Column, alphabet: str, excess: float) -> Column:
    """The chance that ordinary text looks as random as a string; 1 if it fails a test of randomness."""
    size = len(alphabet)
    low = "".join("0" if at < size / 2 else "1" for at in range(size))
    length = F.length(candidate).cast("double")

    def tests(codes: Column) -> Column:
        squares = F.aggregate(F.transform(F.array(*(F.lit(one) for one in alphabet)), lambda one: F.pow(
            length - F.length(F.replace(candidate, one, F.lit(""))), F.lit(2.0))), F.lit(0.0), lambda a, b: a + b)
        chi = squares * size / length - length
        as_text = (chi - (size - 1) - length * excess) / F.sqrt(2.0 * (size - 1) + 4 * length * excess)

        bits = F.translate(candidate, alphabet, low)
        ones = F.length(F.replace(bits, F.lit("0"), F.lit(""))).cast("double")
        pairs = 2 * ones * (length - ones)
        runs = F.length(F.regexp_replace(F.regexp_replace(bits, "0+", "0"), "1+", "1"))
        spread = F.sqrt(pairs * (pairs - length) / (length * length * (length - 1)))
        run_z = F.when(spread > 0, F.abs(runs - 1 - pairs / length) / spread).otherwise(F.lit(99.0))

        middle, variance = (size - 1) / 2, (size * size - 1) / 12
        products = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                              lambda a, b: (a - middle) * (b - middle))
        serial_z = F.abs(F.aggregate(products, F.lit(0.0), lambda a, b: a + b)) / variance / F.sqrt(length - 1)
        return F.when(F.greatest(run_z, serial_z) <= MOST_DEVIATION, _normal_cdf(as_text)).otherwise(F.lit(1.0))

    codes = F.transform(F.split(candidate, ""), lambda one: F.position(one, F.lit(alphabet)) - 1.0)
    return _bound(codes, tests)


def _random_strings(text: Column) -> Column:
    """Spans of strings that are random by the whole battery."""

    def chance(match: Column) -> Column:
        result = F.lit(1.0)
        for pattern, alphabet, excess in reversed(ENCODINGS.values()):
            plain = F.lower(F.replace(match, F.lit("-"), F.lit(""))) if alphabet[-1] == "f" else F.translate(match, "-_", "+/")
            result = F.when(match.rlike(pattern), _text_chance(plain, alphabet, excess)).otherwise(result)
        return result

    def discovered(chances: Column) -> Column:
        ordered = F.transform(F.sort_array(chances), lambda p, k: F.when(
            p <= (k + 1) * FALSE_DISCOVERY_RATE / F.size(chances), p))
        return _bound(F.array_max(ordered), lambda limit: _spans(
            text, CANDIDATE, "random", lambda match, k: F.coalesce(F.get(chances, k) <= limit, F.lit(False))))

    chances = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), chance)
    return F.when(text.rlike(CANDIDATE), _bound(chances, discovered)).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and secrets, an array of (start, rank, kind, end) ordered by start and kind.

    Offsets are code points, the end is exclusive.  Kinds are assignments to names such as ``password``, access
    keys, long lower-case hex strings, and random strings; one string may be found as several kinds.  A null or
    empty text has none, each row is scanned for itself, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [_assignments(text), *(_spans(text, pattern, kind) for kind, pattern in SHAPES.items()),
             _random_strings(text)]
    return docs.select("doc_id", F.sort_array(F.concat(*kinds)).alias("secrets"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the spans of known shapes, and all spans as text."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda one: one["kind"] != "random")
    return find_secrets(docs).select(
        "doc_id", *(count(kind) for kind in KINDS[:3]), F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"), count("random"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secret_digests(read_documents(spark, tables_dir))
