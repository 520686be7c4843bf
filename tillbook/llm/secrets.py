"""Find credentials in texts by their form and by tests of randomness.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Other long strings that mix letters and digits are secrets if they are
significantly unlike ordinary names and words.  Three tests compare a string with
those: the chi-squared statistic of an even use of its characters, the number of runs
of small letters, capitals and digits, and the correlation of neighbouring letters, of
which vowels and consonants take turns in words.  A string must also use the alphabet of
its inferred encoding evenly.  Short strings give the tests less power than long ones, so
the share of ordinary strings among the reported ones is controlled within each band of
lengths, over the whole corpus (Benjamini-Hochberg).

All of it is built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.scratch import Scratch

# Name, pattern, group whose length counts, least length.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings, narrowest first: the form of a string without its marks, and the alphabet.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^([a-z0-9]+|[A-Z0-9]+)$", LOWER + DIGITS),
    ("", LOWER + UPPER + DIGITS),
)
# Ordinary text: the chances that two, and three, letters drawn from it are the same, that the next character
# of a name is of another kind (small, capital, digit), and that neighbouring letters are both vowels or both consonants.
SAME_TWO, SAME_THREE, NEW_KIND, ALIKE = 0.068, 0.0065, 0.14, 0.36
# A string with fewer letters and digits is never random.
LEAST_CHARACTERS = 10
# Chance that a random string fails for using its alphabet unevenly, as a normal value (0.1 %).
UNEVEN = 3.09
# Lengths from which a new band starts, and the share of ordinary strings among the reported ones.
BANDS, FALSE_SHARE = (20, 28, 40, 64, 128), 0.01
# p-values are counted in tenths of a power of ten, down to 10 ** -30.
STEPS = 300


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start, end and text of the leftmost non-overlapping matches, in code points, without those that are too short."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    told = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(found.alias("match"), told.alias("told"), F.slice(between, 1, F.size(found)).alias("gap"))
    parts = parts.cast("array<struct<match:string,told:string,gap:string>>")
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,told:string>>").alias("out"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["told"].alias("told"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    spans = F.aggregate(parts, empty, step, lambda s: s["out"])
    return F.filter(spans, lambda s: F.length(s["told"]) >= least)


def _tail(z: Column) -> Column:
    """Chance of a standard normal value beyond ``z`` (a polynomial for the error function, off by 1e-7 at most)."""
    x = F.abs(z) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    upper = series * F.exp(-x * x) / 2
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _of_kind(kind: int):
    return lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))


def _squares(text: Column, letters: str) -> Column:
    """Sum of the squared counts of all letters."""
    count = lambda c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    return F.aggregate(F.array(*map(F.lit, letters)), F.lit(0.0), lambda s, c: s + F.pow(count(c), F.lit(2.0)))


def _runs(text: Column, kinds: str) -> Column:
    return F.length(F.regexp_replace(text, kinds, "r"))


def _ordinary(token: str) -> Column:
    """p-value of the claim that a string is an ordinary name or made of words."""
    plain = F.translate(token, "-_+/", "")
    n = F.length(plain).cast("double")
    # Characters that come back: the chi-squared statistic grows in step with the number of equal pairs.
    pairs = n * (n - 1) / 2
    spread = pairs * SAME_TWO * (1 - SAME_TWO) + n * (n - 1) * (n - 2) * (SAME_THREE - SAME_TWO**2)
    uneven = (pairs * SAME_TWO - (_squares(F.lower(plain), LOWER + DIGITS) - n) / 2) / F.sqrt(spread)
    # Runs of a kind; a capital and the small letters after it are one.
    kinds = F.replace(F.translate(plain, LOWER + UPPER + DIGITS, "a" * 26 + "A" * 26 + "0" * 10), F.lit("Aa"), F.lit("aa"))
    mixed = (_runs(kinds, "a+|A+|0+") - 1 - NEW_KIND * (n - 1)) / F.sqrt(NEW_KIND * (1 - NEW_KIND) * (n - 1))
    # Neighbouring letters.
    letters = F.translate(F.translate(F.lower(plain), DIGITS, ""), LOWER, "".join("v" if c in "aeiouy" else "c" for c in LOWER))
    steps = F.length(letters) - 1
    linked = (F.length(letters) - _runs(letters, "v+|c+") - ALIKE * steps) / F.sqrt(ALIKE * (1 - ALIKE) * F.greatest(steps, F.lit(1)))
    together = (uneven + mixed + F.when(steps >= 4, linked).otherwise(0.0)) / math.sqrt(3)

    even = F
    for form, alphabet in ENCODINGS:
        text = plain if len(alphabet) in (32, 62) else F.lower(plain)
        free = len(alphabet) - 1
        most = free * (1 - 2 / (9 * free) + UNEVEN * math.sqrt(2 / (9 * free))) ** 3
        even = even.when(plain.rlike(form), len(alphabet) / n * _squares(text, alphabet) - n <= most)
    return F.when((n >= LEAST_CHARACTERS) & even, _let(together, _tail)).otherwise(1.0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in whole texts.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id`` and ``spans``, an array of (start, kind, end) in that order: code
    points, end exclusive, kind 0 to 2 for the patterns and 3 for random strings that
    no pattern covers.  A NULL or empty text has no spans.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[
        F.transform(_spans(text, pattern, group, least), _of_kind(k))
        for k, (_, pattern, group, least) in enumerate(KINDS)
    ])
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), known.alias("known"), _spans(text, CANDIDATE, 0, BANDS[0]).alias("maybe"))
    found = scratch.save(found, "found")
    free = F.filter("maybe", lambda m: ~F.exists("known", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    tokens = found.select("row", F.explode(free).alias("m")).withColumn("p", _ordinary("m.told"))
    band = sum(((F.length("m.told") >= b).cast("int") for b in BANDS[1:]), F.lit(0))
    step = F.least(F.lit(STEPS), F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-300))))).cast("int")
    tokens = scratch.save(tokens.select("row", "m.start", "m.end", band.alias("band"), step.alias("step")), "tokens")
    # At most one row per band and step: the largest p that the control still reports.
    counts = tokens.groupBy("band", "step").count()
    below = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = counts.withColumn("upto", F.sum("count").over(below)).withColumn("all", F.sum("count").over(Window.partitionBy("band")))
    limits = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) * F.col("all") <= FALSE_SHARE * F.col("upto")).groupBy("band").agg(F.min("step").alias("limit"))
    random = tokens.join(F.broadcast(limits), "band").where("step >= limit")
    random = random.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")).alias("random"))
    spans = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return found.join(random, "row", "left").select("doc_id", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(k) for k, *_ in KINDS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
