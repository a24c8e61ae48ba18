"""Learn readable rules that reject low-quality texts.

Text statistics are column expressions. Rules are learned from labelled
statistics by sequential covering: a rule grows by the threshold that best
separates the low-quality rows it still covers, is pruned on rows held back
from growing, and the rows it covers are set aside before the next rule. The
result is an ordered list of threshold conjunctions, applied as one conditional
expression. Learning reads counts of rows by binned statistics only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

SPACE = r"[\x20\x09-\x0D]"

#: Words in a row that count as repeated when they occur twice.
REPEAT_WORDS = 5


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its statistics; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (markup
    characters), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words inside a run of five words that occurs twice) and
    ``n_capitals``. Windows are compared by 64-bit hashes within one text.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    others = [c for c in docs.columns if c != text and c not in made]
    value = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *others,
        F.array_remove(F.split(value, f"{SPACE}+"), "").alias("_words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.length(F.regexp_replace(value, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(value, r"\P{Lu}++", "")).cast("long").alias("n_capitals"),
    )
    words = F.col("_words")
    following = [F.lit(k) for k in range(1, REPEAT_WORDS)]
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WORDS + 1, F.lit(0))),
        lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in following)),
    )
    # Each step has its own column, so that its value is computed once and used by name.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))
    steps = split.withColumn("_windows", windows).withColumn("_sorted", F.when(repeats, F.sort_array(placed)))
    steps = steps.withColumn("_repeats", _repeated_places(F.col("_sorted")))
    return steps.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered_words(F.col("_repeats")), F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_capitals",
    )


def _repeated_places(windows: Column) -> Column:
    """Where the windows start that occur twice or more, given all in order of their hashes."""
    none = F.lit(None).cast("struct<hash:bigint,at:int>")
    after = F.concat(F.slice(windows, 2, F.greatest(F.size(windows) - 1, F.lit(0))), F.array(none))
    equal = F.filter(F.zip_with(windows, after, lambda one, next_: F.when(one.hash == next_.hash, F.array(one["at"], next_["at"]))), lambda pair: pair.isNotNull())
    return F.sort_array(F.array_distinct(F.flatten(equal)))


def _covered_words(places: Column) -> Column:
    """How many words the windows at these places cover."""
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda so_far, at: F.struct((at + REPEAT_WORDS).alias("end"), (so_far.words + at + REPEAT_WORDS - F.greatest(at, so_far.end)).alias("words")),
    )
    return covered.words


def quality_features() -> dict[str, Column]:
    """The ratios that rules set thresholds on; empty texts have ratios of 0."""

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature`` above ``threshold``, or at most that."""

    feature: str
    above: bool
    bin: int
    threshold: float

    def holds(self) -> Column:
        """On the feature itself."""
        value = quality_features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def holds_binned(self) -> Column:
        """On the number of thresholds that the feature exceeds."""
        return F.col(self.feature) > self.bin if self.above else F.col(self.feature) <= self.bin

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds the value exceeds."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda threshold: threshold < value))


def learn_rules(
    labelled: DataFrame,
    quality: str = "quality",
    bins: int = 32,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.95,
    min_rows: int = 5,
) -> list[Rule]:
    """Rules that reject low-quality rows, most productive first.

    ``labelled`` has the text statistics and a label, 0 for low quality; rows
    with a null label are left out. Without rows of both labels, or without any
    rule that is right on ``min_precision`` of the rows held back, there are no
    rules. ``bins`` thresholds are tried for every feature.
    """
    features = quality_features()
    rows = labelled.where(F.col(quality).isNotNull()).select(
        *(f.alias(name) for name, f in features.items()), (F.col(quality) == 0).cast("int").alias("low"), (F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0).alias("held_back")
    )
    cuts = [k / bins for k in range(1, bins)]
    # Thresholds follow the low-quality rows as well as the rest, however rare these are.
    quantiles = rows.groupBy("low").agg(*(F.percentile_approx(name, cuts, 1000).alias(name) for name in features)).collect()
    if len(quantiles) < 2:
        return []
    values = {name: sorted({value for row in quantiles for value in row[name]}) for name in features}
    thresholds = {name: [(a + b) / 2 for a, b in zip(found, found[1:])] for name, found in values.items()}
    binned = rows.select(
        "low",
        "held_back",
        *(_bin(F.col(name), thresholds[name]).alias(name) for name in features),
    )
    counts = materialize(binned.groupBy(*binned.columns).agg(F.count(F.lit(1)).alias("n")).coalesce(8), "quality-counts")
    rules: list[Rule] = []
    left = counts
    for _ in range(max_rules):
        grown = _grow(left, thresholds, max_conditions)
        if not grown:
            break
        rule = _prune(left, grown, min_precision, min_rows)
        if rule:
            rules.append(rule)
        left = left.where(~_all([c.holds_binned() for c in rule or grown]))  # a failed rule's rows are set aside too
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until only low-quality rows are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        covered = rows.where(~F.col("held_back")).where(_all([c.holds_binned() for c in rule]))
        cells = covered.select("low", "n", F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), F.col(name).alias("bin")) for name in thresholds))).alias("cell"))
        table = cells.groupBy("cell.feature", "cell.bin").agg(F.sum(F.col("n") * F.col("low")).alias("low"), F.sum("n").alias("n")).collect()
        low, total = (sum(row[k] for row in table if row.feature == next(iter(thresholds))) for k in ("low", "n"))
        if not low or low == total:
            break
        best, best_gain = None, 0.0
        for name, cut in thresholds.items():
            cell = {row.bin: (row.low, row.n) for row in table if row.feature == name}
            low_below = below = 0
            for at, threshold in enumerate(cut):
                low_below, below = low_below + cell.get(at, (0, 0))[0], below + cell.get(at, (0, 0))[1]
                for above, good, n in ((False, low_below, below), (True, low - low_below, total - below)):
                    gain = good * (math.log2(good / n) - math.log2(low / total)) if good else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(name, above, at, threshold), gain
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float, min_rows: int) -> Rule:
    """Keep the leading conditions that do best on the rows held back; none if all do badly."""
    if not rule:
        return ()
    heads = [_all([c.holds_binned() for c in rule[:k]]) for k in range(1, len(rule) + 1)]
    sums = [F.sum(F.when(head, F.col("n") * value)) for head in heads for value in (F.col("low"), F.lit(1))]
    found = [x or 0 for x in rows.where("held_back").agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()]
    scored = [((2 * low - n), -k, k) for k, (low, n) in enumerate(zip(found[::2], found[1::2]), 1) if n >= min_rows and low >= min_precision * n]
    return rule[: max(scored)[2]] if scored else ()


def keep_expression(rules: list[Rule]) -> Column:
    """False where a rule rejects the row's statistics, the first that holds deciding; else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(_all([c.holds() for c in rule]), False).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", **options: int | float) -> DataFrame:
    """Statistics of every document with two verdicts.

    ``base_failed``: under ten words, or more than a fifth of them repeated.
    ``kept``: passes that and every rule learned from the labels. Documents
    with a null key are judged but teach nothing.
    """
    statistics = materialize(text_statistics(docs.select(key, text), text), "text-statistics")
    marks = labels.select(F.col(key), F.col(quality).alias("_quality"))
    rules = learn_rules(statistics.join(marks, key), "_quality", **options)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keep_expression(rules))
