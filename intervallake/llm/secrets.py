"""Find secrets in texts with patterns and with character Markov models, in SQL functions only.

Patterns find assignments to telling names, access keys and long hexadecimal strings.  Other
long strings are judged by two models of which character follows which: one of random strings,
one of ordinary identifiers.  A string is reported if its log-likelihood ratio is high enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "random")
#: What the models judge: strings of these characters, at least this long.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Natural logarithm of how much likelier a reported string is under the random model.
LEAST_RATIO = 12.0

_SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, pattern: str, kind: int, valid=None) -> Column:
    """Spans of the leftmost non-overlapping matches; positions add up over matches and gaps."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if valid is None else F.regexp_extract_all(text, F.lit(pattern), F.lit(2))
    state = f"struct<at:int,spans:array<{_SPAN}>>"

    def add(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        kept = span if valid is None else F.when(valid(match["value"]), span).otherwise(
            F.array().cast(f"array<{_SPAN}>"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], kept).alias("spans")).cast(state)

    matches = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"),
                           whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")).cast(state)
    return F.when(text.rlike(pattern), F.aggregate(matches, start, add)["spans"]).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def pattern_spans(text: Column) -> list[Column]:
    """Spans of assignments with a value of 6 characters or more, access keys and hex strings."""
    return [_spans(text, ASSIGNMENT, 0, lambda value: F.length(value) >= 6),
            _spans(text, "AKIA[A-Z0-9]{16,}", 1), _spans(text, "[0-9a-f]{24,}", 2)]


@dataclass
class CharacterModels:
    """Log-likelihood ratio, random to ordinary, of each character after each other one.

    A flat list by 128 * character + next character, both as ASCII codes.
    """

    ratios: list[float]

    def ratio(self, string: Column) -> Column:
        """Sum of the ratios over a string of ASCII characters."""
        table = F.split(F.lit(",".join(f"{r:.3f}" for r in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(string, ""), F.ascii)
        steps = F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))),
                           F.slice(codes, 2, F.size(codes)), lambda a, b: F.get(table, a * 128 + b))
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.coalesce(step, F.lit(0.0)))


def train(samples: DataFrame, string_col: str = "string", random_col: str = "is_random") -> CharacterModels:
    """Train both models from labelled strings; all samples count, in any number.

    Only counts of character pairs reach Spark's driver.  Null strings or labels are left out.
    With no samples of a label, its model holds every pair to be equally likely.
    """
    codes = F.transform(F.split(string_col, ""), F.ascii)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))),
                       F.slice(codes, 2, F.size(codes)), lambda a, b: a * 128 + b)
    counts = (samples.where(F.col(string_col).isNotNull() & F.col(random_col).isNotNull())
              .select(F.col(random_col).alias("r"), F.explode(pairs).alias("pair"))
              .where("pair between 0 and 16383").groupBy("r", "pair").count().collect())
    seen = {True: [0] * 16384, False: [0] * 16384}
    for row in counts:
        seen[bool(row["r"])][row["pair"]] = row["count"]
    # 64 characters can follow; half an occurrence is added to each.
    logs = {label: [math.log((n + 0.5) / (sum(table[i - i % 128:i - i % 128 + 128]) + 32))
                    for i, n in enumerate(table)] if any(table) else [-math.log(64)] * 16384
            for label, table in seen.items()}
    return CharacterModels([r - o for r, o in zip(logs[True], logs[False])])


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled samples from a corpus: what the patterns find is random; long words are ordinary."""
    text = F.col(text_col)
    found = F.concat(F.regexp_extract_all(text, F.lit("AKIA[A-Z0-9]{16,}"), F.lit(0)),
                     F.regexp_extract_all(text, F.lit("[0-9a-f]{24,}"), F.lit(0)))
    words = F.regexp_extract_all(text, F.lit(r"\b[A-Za-z_]{12,}\b"), F.lit(0))

    def label(strings: Column, is_random: bool) -> Column:
        return F.transform(strings, lambda s: F.struct(
            s.alias("string"), F.lit(is_random).alias("is_random")))

    return docs.select(F.inline(F.concat(label(found, True), label(words, False))))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def with_secrets(docs: DataFrame, models: CharacterModels, text_col: str = "text") -> DataFrame:
    """``docs`` with ``assign``, ``access``, ``hex`` and ``random``: arrays of (start, kind, end).

    Positions are code points, ends exclusive.  ``random`` holds strings that only the models
    report.  Null and empty texts have none.  All rows are kept; columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumns(dict(zip(KINDS, pattern_spans(text))))
    known = F.concat("assign", "access", "hex")
    guesses = _spans(text, CANDIDATE, 3)
    likely = F.filter(guesses, lambda s: (models.ratio(F.substring(text, s["start"] + 1, s["end"] - s["start"]))
                                          >= LEAST_RATIO)
                      & ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return out.withColumn("random", likely)


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap become one."""
    state = "struct<at:int,out:string>"

    def step(seen: Column, span: Column) -> Column:
        fresh = span["start"] >= seen["at"]
        before = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(seen["out"], before, F.lit(mask))).otherwise(seen["out"])
                        .alias("out")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(state)
    return F.when(F.size(spans) > 0, F.aggregate(
        F.array_sort(spans), start, step, lambda s: F.concat(
            s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)
