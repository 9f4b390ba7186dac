"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects texts in which some share is too high.  Its cutoff is chosen
on labelled documents, separately for short and long texts: going from the
most lenient cutoff to stricter ones, a cutoff is accepted while an exact
binomial test shows that it rejects at most the allowed share of good
documents; the first that fails ends the search.  Testing in a fixed order
needs no correction for the number of cutoffs, and the error level is divided
among rules and length classes.  With probability ``1 - error``, then, all
rules together reject at most ``allowed`` of the good documents in each class.
With too few labels no cutoff is accepted, and the rule rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.text_statistics import text_statistics

ALLOWED = 0.02
ERROR = 0.05
STEPS = 100
#: Length classes by number of words: below each of these, and the rest.
CLASSES = (50, 200, 1000)
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Name of each rule, and the share it limits: one count over another.
RULES = {
    "symbols": ("n_symbols", "n_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "capitals": ("n_upper", "n_chars"),
    "digits": ("n_digits", "n_chars"),
}


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n draws of probability p."""
    x = np.arange(k + 1)
    log_choose = np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in x])
    return float(np.exp(log_choose + x * math.log(p) + (n - x) * math.log1p(-p)).sum())


def accepted_cutoff(good_by_step: list[int], allowed: float, error: float) -> int:
    """Strictest step from which on texts may be rejected; one above the last step rejects none.

    ``good_by_step[i]`` is the number of good documents whose share falls in step i.
    """
    n, rejected, cutoff = sum(good_by_step), 0, len(good_by_step)
    for step in range(len(good_by_step) - 1, -1, -1):
        rejected += good_by_step[step]
        if rejected > allowed * n or binomial_tail(rejected, n, allowed) > error:
            break
        cutoff = step
    return cutoff


def _class() -> Column:
    found = F.lit(len(CLASSES))
    for k in reversed(range(len(CLASSES))):
        found = F.when(F.col("n_words") < CLASSES[k], k).otherwise(found)
    return found


def _step(rule: str) -> Column:
    part, whole = RULES[rule]
    share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return F.least(F.floor(share * STEPS), F.lit(STEPS)).cast("int")


def choose_cutoffs(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                   allowed: float = ALLOWED, error: float = ERROR) -> dict[tuple[int, str], int]:
    """Cutoff step for each length class and rule. What reaches the driver is one count per class, rule and step."""
    good = labels.groupBy(F.col(id_col).alias("labelled")).agg(F.min(label_col).alias("label")).filter("label = 1")
    steps = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in RULES]))
    counted = (
        statistics.join(good, F.col(id_col) == F.col("labelled"))
        .select(_class().alias("class"), steps.alias("at"))
        .groupBy("class", "at.rule", "at.step").count().collect())
    table = {(c, r): [0] * (STEPS + 1) for c in range(len(CLASSES) + 1) for r in RULES}
    for row in counted:
        table[row["class"], row["rule"]][row["step"]] = row["count"]
    return {key: accepted_cutoff(steps, allowed / len(RULES), error / len(table)) for key, steps in table.items()}


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", allowed: float = ALLOWED, error: float = ERROR) -> DataFrame:
    """Judge each document by fixed basic rules and by the rules with chosen cutoffs.

    Returns one row per input row: the id, the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (fewer
    than 10 words, or more than a fifth of them in repeated passages), ``kept``,
    and ``reasons``, the rules that reject the text.  A null or empty text has no
    words and fails.  If a document has several labels, the lowest counts;
    labels without a document are ignored.
    """
    statistics = stage(text_statistics(docs, id_col, text_col), "text-statistics")
    cutoffs = choose_cutoffs(statistics, labels, id_col, label_col, allowed, error)
    reasons = []
    for rule in RULES:
        limit = F.element_at(F.array(*[F.lit(cutoffs[c, rule]) for c in range(len(CLASSES) + 1)]), _class() + 1)
        reasons.append(F.when(_step(rule) >= limit, F.lit(rule)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return statistics.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.array_compact(F.array(*reasons)).alias("reasons"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
