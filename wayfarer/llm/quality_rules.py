"""Quality rules: text statistics, fixed base checks and a learned decision list.

The statistics are column expressions over whole texts. The decision list is
learned by sequential covering: rules are conjunctions of thresholds, each
grown condition by condition on two thirds of the labelled documents and
pruned on the rest. Every step is one small aggregate over binned statistics,
and the learned list is an ordered ``CASE WHEN`` over the same columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.columns import staged, words

REPEAT_WINDOW = 5
BASE_MIN_WORDS = 10
BASE_MAX_REPEAT_PERCENT = 20

# What the learned conditions may test, as shares so that they hold for any text length.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "upper_share": "n_upper / word_chars",
    "mean_word_chars": "word_chars / n_words",
    "distinct_share": "n_distinct / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
    "n_words": "cast(n_words as double)",
}


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and one long per statistic for every row of ``docs`` (needs ``text``).

    ``n_repeat_words`` counts the words lying in five-word windows that occur
    at least twice in the text; ``n_dup_lines`` the lines with a word that
    equal an earlier line. Null and empty texts have zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*keep, text.alias("_text"), words(text).alias("_words")).select(
        *keep, "_text", F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.transform("_words", lambda x: F.xxhash64(x)).alias("_hashes"))
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get("_hashes", i + k) for k in range(1, REPEAT_WINDOW)]))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\f\r"))) > 0)
    counted = split.select(
        *keep,
        F.size("_hashes").cast("long").alias("n_words"),
        "word_chars",
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_upper"),
        F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct"),
        lines.alias("_lines"),
        windows.alias("_windows"),
    )
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.select(
        "*", F.when(repeated, by_hash).alias("_ordered"))
    same = lambda x, i: F.coalesce(F.get("_ordered", i)["h"] == x["h"], F.lit(False))
    starts = ordered.select("*", F.sort_array(F.transform(
        F.filter("_ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])).alias("_starts"))
    covered = F.aggregate(
        F.transform("_starts", lambda p, i: F.least(
            F.coalesce(F.get("_starts", i + 1) - p, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
        F.lit(0), lambda a, x: a + x)
    return starts.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_upper", "n_distinct",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """True for texts too short or too repetitive to judge further."""
    return (F.col("n_words") < BASE_MIN_WORDS) | (
        100 * F.col("n_repeat_words") > BASE_MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction that marks documents as bad, with its precision on the pruning part."""

    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column()
        return F.coalesce(out, F.lit(False))


def feature(name: str) -> Column:
    """A named share; 0 where its denominator is 0."""
    numerator, _, denominator = FEATURES[name].partition(" / ")
    if not denominator:
        return F.expr(numerator)
    return F.coalesce(F.try_divide(F.col(numerator), F.col(denominator)), F.lit(0.0))


def first_rule(rules: list[Rule]) -> Column:
    """Position of the first rule that fires, as one ordered conditional; null if none does."""
    out = None
    for i, rule in enumerate(rules):
        out = F.when(rule.column(), i) if out is None else out.when(rule.column(), i)
    return F.lit(None).cast("int") if out is None else out


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    bins: int = 24,
    max_rules: int = 10,
    max_conditions: int = 3,
    min_precision: float = 0.9,
    min_covered: int = 5,
) -> list[Rule]:
    """Learn an ordered list of rules for documents with ``quality`` 0.

    ``statistics`` has ``doc_id`` and the columns of :func:`text_statistics`;
    ``labels`` has ``doc_id`` and ``quality``. Rows with a null id or label,
    and ids whose labels disagree, are left out. No usable labels, or only
    one kind, give an empty list. Only bin counts reach the caller's machine.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("_low"), F.max("quality").alias("_high"))
        .where("_low = _high").select("doc_id", (F.col("_low") == 0).cast("int").alias("bad"))
    )
    names = list(FEATURES)
    rows = statistics.where(~base_failed()).join(agreed, "doc_id").select(
        "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"),
        *[feature(n).alias(n) for n in names])
    rows = staged(rows, "labelled-statistics")
    cuts_row = rows.agg(*[
        F.percentile_approx(n, [i / bins for i in range(1, bins)], 1000).alias(n) for n in names]).first()
    if cuts_row[0] is None:
        return []
    cuts = {n: sorted(set(cuts_row[n])) for n in names}
    binned = rows.select("bad", "grow", *[
        sum((F.when(F.col(n) > t, 1).otherwise(0) for t in cuts[n]), F.lit(0)).alias(n) for n in names])
    # Equal rows are counted once; the covering steps below read these counts.
    binned = staged(binned.groupBy("bad", "grow", *names).agg(F.count("*").alias("n")), "binned-statistics")

    def holds(c: Condition) -> Column:
        edge = cuts[c.feature].index(c.threshold)
        return F.col(c.feature) > edge if c.above else F.col(c.feature) <= edge

    def fires(conditions) -> Column:
        out = F.lit(True)
        for c in conditions:
            out = out & holds(c)
        return out

    def counts(left: DataFrame) -> dict[str, dict[int, tuple[int, int]]]:
        long = left.select("bad", "n", F.explode(F.map_from_arrays(
            F.array(*map(F.lit, names)), F.array(*map(F.col, names)))).alias("feature", "bin"))
        found: dict[str, dict[int, tuple[int, int]]] = {n: {} for n in names}
        for r in long.groupBy("feature", "bin").agg(
                F.sum(F.col("n") * F.col("bad")).alias("bad"), F.sum("n").alias("n")).collect():
            found[r["feature"]][r["bin"]] = (r["bad"], r["n"] - r["bad"])
        return found

    def best(left: DataFrame) -> tuple[Condition, int, int] | None:
        """The condition with the highest information gain, and the bad and good rows it keeps."""
        top, top_gain = None, 1e-9
        for name, table in counts(left).items():
            bad, good = (sum(v[k] for v in table.values()) for k in (0, 1))
            if not bad:
                continue
            before, low_bad, low_good = math.log2(bad / (bad + good)), 0, 0
            for edge, threshold in enumerate(cuts[name]):
                low_bad += table.get(edge, (0, 0))[0]
                low_good += table.get(edge, (0, 0))[1]
                for above, p, q in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    gain = p * (math.log2(p / (p + q)) - before) if p else 0
                    if gain > top_gain:
                        top, top_gain = (Condition(name, above, threshold), p, q), gain
        return top

    rules: list[Rule] = []
    left = binned
    while len(rules) < max_rules:
        conditions: list[Condition] = []
        growing = left.where("grow")
        while len(conditions) < max_conditions and (found := best(growing)):
            conditions.append(found[0])
            growing = growing.where(holds(found[0]))
            if found[2] == 0:
                break
        if not conditions:
            break
        # Pruning: of all leading parts of the conjunction, keep the one that does best on unseen rows.
        parts = [conditions[: k + 1] for k in range(len(conditions))]
        seen = left.where("not grow").agg(*[
            F.coalesce(F.sum(F.when(fires(p), F.col("n") * v)), F.lit(0))
            for p in parts for v in (F.col("bad"), 1 - F.col("bad"))]).first()
        scored = [((seen[2 * k] + 1) / (seen[2 * k] + seen[2 * k + 1] + 2), -k) for k in range(len(parts))]
        value, k = max(scored)
        bad, good = seen[-2 * k], seen[-2 * k + 1]
        if bad < min_covered or bad / (bad + good) < min_precision:
            break
        rules.append(Rule(tuple(parts[-k]), bad / (bad + good)))
        left = left.where(~fires(parts[-k]))
    return rules


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first that fires, else null) and ``kept``."""
    return statistics.select(
        "*", base_failed().alias("base_failed"), first_rule(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
