"""Learned decision lists that tell low-quality documents from good ones.

``learn_rules`` grows and prunes threshold conjunctions by sequential covering over the
statistics of labelled documents. ``verdict`` turns the ordered rules into one conditional
column expression, so applying them runs inside Spark's own operators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import SPACE_CLASS, without_spaces

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
WINDOW = 3

# What rules may test: name -> column over the statistics of ``with_statistics``.
FEATURES = {
    "n_words": lambda p: F.col(f"{p}n_words"),
    "word_length": lambda p: F.col(f"{p}word_chars") / F.greatest(F.col(f"{p}n_words"), F.lit(1)),
    "symbol_share": lambda p: F.col(f"{p}n_symbols") / F.greatest(F.col(f"{p}word_chars"), F.lit(1)),
    "dup_line_share": lambda p: F.col(f"{p}n_dup_lines") / F.greatest(F.col(f"{p}n_lines"), F.lit(1)),
    "repeat_share": lambda p: F.col(f"{p}n_repeat_words") / F.greatest(F.col(f"{p}n_words"), F.lit(1)),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float


@dataclass(frozen=True)
class Rule:
    """A document meeting all conditions is rejected."""

    conditions: tuple[Condition, ...]


def with_statistics(docs: DataFrame, prefix: str = "") -> DataFrame:
    """Add the statistics of ``text`` as columns named ``prefix`` + name.

    A null text counts as an empty one. Words are runs of anything but ASCII white space.
    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more in
    the text: window hashes are sorted with their positions, so a long text costs n log n.
    """
    p, text = prefix, F.coalesce(F.col("text"), F.lit(""))
    out = docs.withColumn(f"{p}words", F.regexp_extract_all(text, F.lit(f"[^{SPACE_CLASS}]+"), F.lit(0)))
    words = F.col(f"{p}words")
    out = out.withColumns({
        f"{p}n_words": F.size(words).cast("long"),
        f"{p}word_chars": F.length(without_spaces(text)).cast("long"),
        f"{p}n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        f"{p}lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE_CLASS}]")),
        f"{p}windows": F.sort_array(F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - F.lit(WINDOW - 1), F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                  i.alias("at")))),
    })
    windows = F.col(f"{p}windows")
    out = out.withColumns({
        f"{p}n_lines": F.size(f"{p}lines").cast("long"),
        f"{p}n_dup_lines": (F.size(f"{p}lines") - F.size(F.array_distinct(f"{p}lines"))).cast("long"),
        f"{p}repeated": F.sort_array(F.transform(
            F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i + 1)["hash"])
                     | (w["hash"] == F.get(windows, i - 1)["hash"])),
            lambda w: w["at"])),
    })
    covered = F.aggregate(
        f"{p}repeated", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"])
    out = out.withColumn(f"{p}n_repeat_words", covered.cast("long"))
    # Filters do not move below a generator. Below the projections above, they would compute the
    # windows again for each element they look at.
    names = [f"{p}{c}" for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    return out.select(*docs.columns, F.inline(F.array(F.struct(*names))))


def base_failed(prefix: str = "") -> Column:
    """Too short to judge, or mostly repeated phrases."""
    words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > 50 * words)


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and bad-quality flags of at most ``max_labelled`` labelled documents.

    The sample follows a hash of the id, so it is spread evenly and repeats between runs. It
    bounds what reaches the driver and what is broadcast. Documents that the base checks
    reject are left out, because no rule sees them.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
            .where(~base_failed())
            .select(*(f("").cast("double").alias(n) for n, f in FEATURES.items()), "quality").collect())
    values = np.array([[r[n] for n in FEATURES] for r in rows], dtype=float).reshape(len(rows), len(FEATURES))
    return values, np.array([r["quality"] == 0 for r in rows], dtype=bool)


def _matches(rule: tuple[Condition, ...], values: np.ndarray) -> np.ndarray:
    hit, names = np.ones(len(values), dtype=bool), list(FEATURES)
    for c in rule:
        column = values[:, names.index(c.feature)]
        hit &= column > c.threshold if c.above else column <= c.threshold
    return hit


def _candidates(values: np.ndarray, cuts: int) -> list[Condition]:
    """Thresholds halfway between neighbouring quantiles of each feature."""
    found = []
    for k, name in enumerate(FEATURES):
        points = np.unique(np.quantile(values[:, k], np.linspace(0, 1, cuts + 1)))
        found += [Condition(name, above, float(t)) for t in (points[1:] + points[:-1]) / 2 for above in (True, False)]
    return found


def _grow(values: np.ndarray, bad: np.ndarray, cuts: int, max_conditions: int) -> tuple[Condition, ...]:
    """Add the condition with the highest information gain until only bad documents match."""
    rule, hit = (), np.ones(len(bad), dtype=bool)
    while len(rule) < max_conditions and (~bad & hit).any():
        p, n = (bad & hit).sum(), hit.sum()
        best, best_gain = None, 1e-9
        for c in _candidates(values[hit], cuts):
            now = hit & _matches((c,), values)
            q, m = (bad & now).sum(), now.sum()
            gain = q * (np.log2(q / m) - np.log2(p / n)) if q else 0.0
            if gain > best_gain:
                best, best_gain = c, gain
        if best is None:
            break
        rule += (best,)
        hit &= _matches((best,), values)
    return rule


def _prune(rule: tuple[Condition, ...], values: np.ndarray, bad: np.ndarray) -> tuple[Condition, ...]:
    """Drop trailing conditions while (bad - good) / matched on held-back rows does not fall."""
    def worth(r):
        hit = _matches(r, values)
        return (2.0 * (bad & hit).sum() - hit.sum()) / max(1, hit.sum()) if r else -1.0

    best = rule
    for end in range(len(rule) - 1, 0, -1):
        if worth(rule[:end]) >= worth(best):
            best = rule[:end]
    return best


def learn_rules(values: np.ndarray, bad: np.ndarray, *, min_precision: float = 0.95, min_matches: int = 5,
                cuts: int = 64, max_conditions: int = 4, max_rules: int = 12) -> list[Rule]:
    """Sequential covering: learn a rule, remove what it covers, learn the next.

    Two rows in three grow a rule and the third prunes it. Learning stops at the first rule
    below ``min_precision`` or ``min_matches`` over all remaining rows, so good documents stay
    when the labels do not separate the classes. Without bad rows there are no rules.
    """
    rules, held = [], np.arange(len(bad)) % 3 == 2
    while bad.any() and len(rules) < max_rules:
        rule = _prune(_grow(values[~held], bad[~held], cuts, max_conditions), values[held], bad[held])
        hit = _matches(rule, values)
        if not rule or hit.sum() < min_matches or (bad & hit).sum() < min_precision * hit.sum():
            break
        rules.append(Rule(rule))
        values, bad, held = values[~hit], bad[~hit], held[~hit]
    return rules


def verdict(rules: list[Rule], prefix: str = "") -> Column:
    """The number of the first rule that rejects a document, or null, as ordered conditions."""
    out = None
    for i, rule in enumerate(rules):
        met = F.lit(True)
        for c in rule.conditions:
            value = FEATURES[c.feature](prefix)
            met &= value > c.threshold if c.above else value <= c.threshold
        out = F.when(met, i) if out is None else out.when(met, i)
    return F.lit(None).cast("int") if out is None else out


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Rules learned from a sample of at most ``max_labelled`` labelled documents."""
    return learn_rules(*labelled_statistics(docs, labels, max_labelled))


def judge(docs: DataFrame, rules: list[Rule], prefix: str = "") -> DataFrame:
    """Add the statistics, ``base_failed``, ``rule`` (what rejected it) and ``kept`` to each row.

    Every row is kept in the output, repeated ones and those with null ids too.
    """
    p = prefix
    return (with_statistics(docs, p).withColumn(f"{p}base_failed", base_failed(p))
            .withColumn(f"{p}rule", F.when(~F.col(f"{p}base_failed"), verdict(rules, p)))
            .withColumn(f"{p}kept", ~F.col(f"{p}base_failed") & F.col(f"{p}rule").isNull()))
