"""Quality filter by a learned decision list, in Spark expressions only.

Each text gets a row of plain measures. From labelled rows, sequential covering
learns an ordered list of rules such as ``symbols_per_word >= 0.8 AND
mean_word_length >= 7.1 -> reject``: it grows a rule condition by condition on two
thirds of the labelled rows, prunes it on the rest, sets the rows it covers aside
and starts the next. Every step is one Spark aggregation whose result has a few
rows per measure, whatever the number of documents. The finished list is one
``CASE WHEN`` over the measures.

Null texts count as empty. Rows may repeat: each is measured and judged alone.
An empty table, no labels, or labels of one class give an empty list, which keeps
every document. Two 3-word windows of one text count as equal if their 64-bit
hashes are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.stored import written
from lapsewise.llm.columns import spare_name, text_or_empty, words_of

SYMBOLS = r"[#*$%&|<>]"
#: Shares and means that the rules may test.
MEASURES = (
    "mean_word_length", "symbols_per_word", "duplicate_line_share", "repeated_word_share",
    "distinct_word_share", "exclamations_per_word", "capital_share", "digit_share",
)


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold``, or ``measure < threshold`` where ``at_least`` is false."""

    measure: str
    at_least: bool
    threshold: float

    def column(self, measures: Column) -> Column:
        value = measures[self.measure]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Windows are sorted by hash so that equal ones are neighbours; the starts of
    repeated ones, back in text order, each add the words not yet covered.
    """
    # As a lambda's argument, the array is built once per text, not once per word.
    return F.get(F.transform(F.array(words), _repeated_in), F.lit(0))


def _repeated_in(words: Column) -> Column:
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        ),
    )
    starts = F.transform(
        F.array(F.sort_array(windows)),
        lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
            lambda x: x["i"],
        )),
    )
    covered = F.transform(starts, lambda p: F.aggregate(
        F.transform(p, lambda v, k: F.coalesce(F.least(F.lit(3), v - F.get(p, k - 1)), F.lit(3))),
        F.lit(0).cast("bigint"), lambda total, n: total + n,
    ))
    return F.when(F.size(words) >= 4, F.get(covered, F.lit(0))).otherwise(F.lit(0).cast("bigint"))


def measure_texts(docs: DataFrame, into: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts and of the ``MEASURES``.

    Counts: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in 3-word windows found twice or more).
    """
    words, lines = spare_name(docs, "text_words"), spare_name(docs, "text_lines")
    text = text_or_empty(text_col)
    split = docs.withColumns({
        words: words_of(text),
        lines: F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    w, n = F.col(words), F.size(F.col(words)).cast("bigint")
    counted = split.withColumn(into, F.struct(
        n.alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        F.size(F.array_distinct(w)).alias("n_distinct"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit(r"[0-9]")).alias("n_digits"),
    )).drop(words, lines)
    s = F.col(into)
    ratio = lambda part, whole: F.coalesce(s[part] / F.nullif(s[whole], F.lit(0)), F.lit(0.0))
    return counted.withColumn(into, F.struct(
        *(s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        ratio("n_repeat_words", "n_words").alias("repeated_word_share"),
        ratio("n_distinct", "n_words").alias("distinct_word_share"),
        ratio("n_exclamations", "n_words").alias("exclamations_per_word"),
        ratio("n_capitals", "word_chars").alias("capital_share"),
        ratio("n_digits", "word_chars").alias("digit_share"),
    ))


def _all_of(rule: Rule, measures: Column) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column(measures)
    return met


def learn_rules(
    labelled: DataFrame,
    measures: str,
    bad: str,
    split_key: str,
    thresholds: int = 40,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """Ordered rules that pick out the rows whose boolean column ``bad`` is true.

    Candidate thresholds are quantiles of each measure among the bad rows and
    among the good ones. A rule is kept if at least ``min_precision`` of the
    labelled rows that it covers, and that no earlier rule covers, are bad.
    """
    values = [F.col(measures)[m] for m in MEASURES]
    shares = [i / thresholds for i in range(thresholds + 1)]
    cuts: dict[str, list[float]] = {m: [] for m in MEASURES}
    for row in labelled.groupBy(bad).agg(*(F.percentile_approx(v, shares, 2000) for v in values)).collect():
        for m, found in zip(MEASURES, row[1:], strict=True):
            cuts[m] = sorted({*cuts[m], *found})

    def bin_of(m: str, value: Column) -> Column:
        """How many thresholds the value reaches."""
        return F.size(F.filter(F.array(*map(F.lit, cuts[m])), lambda c: c <= value)) if cuts[m] else F.lit(0)

    table = written(labelled.select(
        F.col(measures).alias("m"), F.col(bad).alias("bad"),
        (F.pmod(F.xxhash64(split_key), F.lit(3)) > 0).alias("grows"),
        F.array(*(bin_of(m, v) for m, v in zip(MEASURES, values, strict=True))).alias("bins"),
    ), "labelled")

    def grown(rest: DataFrame) -> Rule:
        rule: Rule = ()
        while len(rule) < max_conditions:
            counts = (
                rest.where(F.col("grows") & _all_of(rule, F.col("m")))
                .select("bad", F.posexplode("bins").alias("k", "bin"))
                .groupBy("k", "bin").agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect()
            )
            p_all = sum(r.p for r in counts if r.k == 0)
            n_all = sum(r.n for r in counts if r.k == 0)
            if not p_all or not n_all:
                break
            best = max(_candidates(counts, cuts, p_all, n_all), key=lambda x: x[0], default=(0.0, None))
            if best[0] <= 1e-9:
                break
            rule += (best[1],)
        return rule

    def pruned(rest: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
        """The shortest start of ``rule`` that does best on the rows kept for pruning,
        with what it covers among all."""
        counted = []
        for k in range(1, len(rule) + 1):
            met = _all_of(rule[:k], F.col("m"))
            for held in (~F.col("grows"), F.lit(True)):
                counted += [F.count_if(met & held & F.col("bad")), F.count_if(met & held & ~F.col("bad"))]
        row = rest.agg(*(c.alias(f"c{i}") for i, c in enumerate(counted))).first()
        parts = [(rule[: i // 4 + 1], *row[i : i + 4]) for i in range(0, len(row), 4)]
        worth = lambda x: (x[1] - x[2]) / (x[1] + x[2]) if x[1] + x[2] else -1.0
        best = max(parts, key=lambda x: (worth(x), -len(x[0])))
        return best[0], best[3], best[4]

    rules: list[Rule] = []
    rest = table
    while len(rules) < max_rules:
        rule = grown(rest)
        if not rule:
            break
        rule, p, n = pruned(rest, rule)
        if p < min_covered or p < min_precision * (p + n):
            break
        rules.append(rule)
        rest = rest.where(~_all_of(rule, F.col("m")))
    return rules


def _candidates(counts: list, cuts: dict[str, list[float]], p_all: int, n_all: int):
    """Each threshold of each measure, from either side, with its information gain."""
    before = math.log2(p_all / (p_all + n_all))
    by = {(r.k, r.bin): (r.p, r.n) for r in counts}
    for k, m in enumerate(MEASURES):
        p_low = n_low = 0
        for i, threshold in enumerate(cuts[m]):
            p, n = by.get((k, i), (0, 0))
            p_low, n_low = p_low + p, n_low + n
            for at_least, p, n in ((True, p_all - p_low, n_all - n_low), (False, p_low, n_low)):
                if p:
                    yield p * (math.log2(p / (p + n)) - before), Condition(m, at_least, threshold)


def passes(rules: list[Rule], measures: Column) -> Column:
    """False where a rule of the list applies, else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(_all_of(rule, measures), F.lit(False)).otherwise(verdict)
    return verdict


def base_failed(measures: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Texts too short to judge, or mostly made of repeated 3-word windows."""
    return (measures["n_words"] < min_words) | (
        100 * measures["n_repeat_words"] > max_repeat_percent * measures["n_words"]
    )


def learn_from_labels(measured: DataFrame, labels: DataFrame, measures: str, id_col: str = "doc_id") -> list[Rule]:
    """Rules learned from a table of (id, quality 0 or 1); rows without a label are ignored."""
    known = labels.where(F.col("quality").isNotNull()).select(id_col, (F.col("quality") == 0).alias("is_bad"))
    rows = measured.select(id_col, F.col(measures).alias("measured"))
    return learn_rules(rows.join(known, id_col), "measured", "is_bad", id_col)


def keep_good_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects; the rules are learned from ``labels``."""
    into = spare_name(docs, "measures")
    # Stored with the texts: measuring them costs far more than reading them again.
    measured = written(measure_texts(docs, into, text_col), "measured-texts")
    rules = learn_from_labels(measured, labels, into, id_col)
    return measured.where(passes(rules, F.col(into))).select(*(f"`{c}`" for c in docs.columns))
