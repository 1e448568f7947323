"""Quality rules learned as a decision list, with DataFrame functions only.

Statistics of each text are Spark expressions.  Sequential covering learns
rules from labelled statistics: a rule grows by the threshold condition that
separates bad from good texts best, is pruned on rows kept aside, and the bad
rows it covers are set aside for the next rule.  The rules become one ordered
``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.tables import saved

WINDOW = 8
#: Ratios that rules put thresholds on, from the counted statistics.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
THRESHOLDS = [i / 20 for i in range(1, 20)]


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature: above it, or at most it."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found more than once in the text.

    Windows are hashed; only if some hashes repeat are they sorted with their
    places, so that equal windows become neighbours.  Going through the places
    of repeated windows in order, each adds the words not counted yet.
    """
    def hashes(word: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(word) - WINDOW),
                           lambda place: F.xxhash64(*[F.get(word, place + i) for i in range(WINDOW)]))

    def places(ordered: Column) -> Column:
        twice = F.transform(ordered, lambda w, i: F.when(
            F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)), w["place"]))
        return F.array_sort(F.array_compact(twice))

    def covered(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.aggregate(let(ordered, places), start, lambda s, place: F.struct(
            (s["words"] + place + WINDOW - F.greatest(s["end"], place)).alias("words"),
            (place + WINDOW).alias("end")))["words"]

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda word: let(
        hashes(word), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)))
    return F.when(F.size(words) >= WINDOW, counted).otherwise(0)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that quality rules use; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in 8-word windows found twice or more),
    ``n_exclamations`` and ``n_capitals`` (A-Z).  Input columns with these
    names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def removed(pattern: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))

    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    rows = docs.withColumn("_counts", counts).withColumns({
        "n_symbols": removed(r"[#*$%&|<>]+").cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_exclamations": removed("!+").cast("long"),
        "n_capitals": removed("[A-Z]+").cast("long")})
    names = ["n_words", "word_chars", "n_repeat_words"]
    return rows.withColumns({n: F.col("_counts")[n] for n in names}).drop("_counts")


def _thresholds(rows: DataFrame) -> list[list[float]]:
    """Candidate thresholds of each feature: quantiles of the good and of the bad texts."""
    shares = [0.001, 0.01, *THRESHOLDS, 0.99, 0.999]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES]).collect()
    return [sorted({t for row in found for t in row[f] or ()}) for f in FEATURES]


def _bin(feature: str, thresholds: list[float]) -> Column:
    """Number of thresholds below the value."""
    below = F.array(*map(F.lit, thresholds)).cast("array<double>")
    return F.size(F.filter(below, lambda threshold: threshold < F.col(feature)))


def _grow(rows: DataFrame, thresholds: list[list[float]], most_conditions: int) -> Rule:
    """Add the condition with the best information gain until only bad texts are covered."""
    rule: list[Condition] = []
    while len(rule) < most_conditions:
        covered = rows.where(" and ".join(["true", *[c.sql() for c in rule]]))
        counts = (covered.select("bad", F.posexplode("bins").alias("feature", "bin")).groupBy("feature", "bin")
                  .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
        options = []
        for place, feature in enumerate(FEATURES):
            bins = [r for r in counts if r["feature"] == place]
            bad, good = sum(r["bad"] for r in bins), sum(r["good"] for r in bins)
            if not bad or not good:
                return tuple(rule)
            for i, threshold in enumerate(thresholds[place]):
                b, g = (sum(r[k] for r in bins if r["bin"] > i) for k in ("bad", "good"))
                for above, b, g in ((True, b, g), (False, bad - b, good - g)):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    options.append((gain, feature, above, threshold))
        gain, feature, above, _ = max(options)
        if gain <= 1e-6:
            break
        # Of thresholds that separate equally well, take the middle one, or of two the one further from bad texts.
        equal = sorted((t for *best, t in options if best == [gain, feature, above]), reverse=not above)
        threshold = equal[(len(equal) - 1) // 2]
        rule.append(Condition(feature, above, threshold))
    return tuple(rule)


def _prune(rows: DataFrame, rule: Rule, precision: float) -> Rule:
    """Shortest beginning of the rule that is best on rows kept aside; empty if too many good texts are hit."""
    starts = [" and ".join(c.sql() for c in rule[:n]) for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.coalesce(F.sum(F.when(F.expr(s), F.col("bad") if k else 1 - F.col("bad"))), F.lit(0))
                        for s in starts for k in (1, 0)]).first() if rule else []
    best = max([(round((b - g) / (b + g), 3), -n) for n, (b, g) in enumerate(zip(counts[::2], counts[1::2]), 1)
                if b + g and b / (b + g) >= precision], default=(0, 0))
    return rule[:-best[1]]


def learn_rules(labelled: DataFrame, label_col: str = "quality", most_rules: int = 10, most_conditions: int = 3,
                precision: float = 0.95) -> list[Rule]:
    """Rules that find texts labelled 0, in the order they were learned.

    ``labelled`` has the columns of :func:`with_statistics` and 0/1 labels;
    other rows are ignored.  All rows are used: each step is one aggregation,
    of which a few numbers per feature and threshold reach the driver.  A rule
    must reach ``precision`` on the third of the rows that it wasn't grown on.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).selectExpr(
        f"1 - {label_col} as bad", "pmod(xxhash64(*), 3) = 0 as aside",
        *[f"cast({sql} as double) as {name}" for name, sql in FEATURES.items()])
    rows = saved(rows, "labelled")
    thresholds = _thresholds(rows)
    rows = saved(rows.withColumn("bins", F.array(*map(_bin, FEATURES, thresholds))), "binned")
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule = _prune(rows.where("aside"), _grow(rows.where("not aside"), thresholds, most_conditions), precision)
        if not rule:
            break
        rules.append(rule)
        rows = rows.where("not (" + " and ".join(c.sql() for c in rule) + ")")
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """Number (1, 2, ...) of the first rule that a text meets, null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        condition = " and ".join(f"({FEATURES[c.feature]}) {'>' if c.above else '<='} {c.threshold!r}D" for c in rule)
        verdict = F.when(F.expr(condition), F.lit(number)).otherwise(verdict)
    return verdict


def apply_rules(rows: DataFrame, rules: list[Rule], least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first learned rule met, or null) and ``kept`` to rows with statistics.

    A text fails the base rules with fewer than ``least_words`` words or more
    than ``most_repeated`` % of its words in repeated windows.
    """
    failed = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated} * n_words")
    return (rows.withColumn("base_failed", failed).withColumn("rule", rule_number(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
