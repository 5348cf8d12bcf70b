"""Rules that drop junk documents, as a short-circuit cascade.

Each rule is a condition under which a document is rejected.  Rules run one
after the other, and a rejected document skips the rest.  The order comes from
a sample: next is always the rule that rejects most, for the time it takes, of
what the rules before it let pass.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygrid.sources.staging import stage

SPACE = " \t\n\x0b\f\r"
_POSITION_BITS = 27  # of a packed window; the other bits hold a hash


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text between ASCII white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """Words in 3-word windows that occur twice or more.

    Windows are packed into one number each (hash, then position) and sorted,
    which brings equal ones together; neighbours count as equal if their words
    are.  A repeated window adds the words that the one before it lacks.
    """
    def position(packed: Column) -> Column:
        return packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")

    def window(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    def same(x: Column, y: Column) -> Column:
        i, j = position(x), position(y)
        alike = F.shiftright(x, _POSITION_BITS) == F.shiftright(y, _POSITION_BITS)
        return F.coalesce(alike & reduce(Column.__and__, [a == b for a, b in zip(window(i), window(j))]), F.lit(False))

    packed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.shiftleft(
        F.xxhash64(*window(i)), _POSITION_BITS).bitwiseOR(i.cast("long")))
    repeated = _let(F.sort_array(packed), lambda all_: F.filter(
        all_, lambda x, k: same(x, F.get(all_, k + 1)) | same(x, F.get(all_, k - 1))))
    places = F.sort_array(F.transform(repeated, position))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda at, i: F.struct(
        (at["n"] + F.least(F.lit(3), i - at["last"])).alias("n"), i.alias("last")))["n"]
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(covered)


def text_measures(text: Column) -> Column:
    """Struct of what the rules look at: n_words, word_chars, n_symbols,
    n_dup_lines and n_repeat_words.  All are 0 for a null text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    repeated_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return _let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(repeated_lines, F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def junk_rules() -> dict[str, Column]:
    """The library's rules, over a text's columns and measures.  The shares are
    set so that prose passes in any language written with letters."""
    capitals = F.regexp_count(F.col("text"), F.lit("\\p{Lu}"))
    closing = F.regexp_count(F.col("text"), F.lit("[!?]{2,}"))
    return {
        "symbols": 100 * F.col("n_symbols") > 10 * F.col("n_words"),
        "repeated lines": 3 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
        "repeated words": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
        "word length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "capitals": 100 * capitals > 40 * F.col("word_chars"),
        "exclamations": 10 * closing > F.col("n_words"),
    }


def rule_costs(sample: DataFrame, rules: dict[str, Column], repeats: int = 8) -> dict[str, float]:
    """Seconds that each rule takes on ``sample``, as a power of four.

    Each is applied to every row ``repeats`` times in one job, less the time of a
    job without a rule.  The coarse steps keep the order of the rules the same
    when times vary from run to run."""
    rows = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def seconds(rule: Column) -> float:
        began = time.perf_counter()
        rows.agg(F.count_if(rule & (F.col("again") > 0))).collect()
        return time.perf_counter() - began

    idle = min(seconds(F.col("n_words") < 0) for _ in range(3))
    return {name: 4.0 ** round(math.log(max(seconds(rule) - idle, 0.05), 4)) for name, rule in rules.items()}


def ordered_by_yield(sample: DataFrame, rules: dict[str, Column], costs: dict[str, float]) -> list[str]:
    """Names of the rules: next is always the one with most rejections for its
    cost among the rows of ``sample`` that those before it let pass."""
    names = list(rules)
    broken = F.array(*[F.coalesce(rules[name], F.lit(False)) for name in names])
    left = [(row["broken"], row["count"]) for row in sample.groupBy(broken.alias("broken")).count().collect()]
    order: list[str] = []
    while len(order) < len(names):
        rejected = {name: sum(n for broken, n in left if broken[i]) for i, name in enumerate(names) if name not in order}
        best = max(rejected, key=lambda name: (rejected[name] / costs[name], -costs[name]))
        order.append(best)
        left = [(broken, n) for broken, n in left if not broken[names.index(best)]]
    return order


def _measured(docs: DataFrame) -> DataFrame:
    measured = docs.select(F.col("doc_id").cast("long"), "text", text_measures(F.col("text")).alias("measures"))
    return measured.select("doc_id", "text", "measures.*").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def apply_rules(docs: DataFrame, rules: dict[str, Column] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Measure and judge every row of ``docs`` (doc_id, text).

    Returns doc_id, the measures, base_failed (fewer than 50 words, or more
    than half of them in repeated windows) and kept.  Documents that pass the
    base rule go through the cascade of ``rules`` (the library's own by
    default); a rule that is null for a document does not reject it.

    Null and empty texts have no words and fail the base rule.  One row is
    returned for each row; other columns are ignored.  Only the order of the
    rules is taken from a sample of about ``sample_rows``.
    """
    rules = junk_rules() if rules is None else rules
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stage(_measured(docs.sample(share, seed=1)), "rule-sample").where("NOT base_failed")
    order = ordered_by_yield(sample, rules, rule_costs(sample, rules))
    rejected = reduce(Column.__or__, [F.coalesce(rules[name], F.lit(False)) for name in order], F.col("base_failed"))
    return _measured(docs).withColumn("kept", ~rejected).drop("text")
