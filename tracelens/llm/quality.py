"""A ledger of quality rules.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a named choice of rules) is applied
later by a bitwise test, and its ablation needs only the counts per bit mask.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in bit order, each with the condition under which a document fails it.
#: New rules go to the end; a bit never changes its meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_upper > n_upper + n_lower",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
#: The rules that each version of the policy applies.
POLICIES = {
    "base": ["few_words", "repeated_phrases"],
    "v1": list(RULES),
}
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower"]


def measure_text(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one UTF-8 text.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    windows of three words that the text holds twice or more.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = {w for w, n in Counter(windows).items() if n > 1}
        end = 0
        for i, window in enumerate(windows):
            if window in often:
                repeated += i + 3 - max(i, end)
                end = i + 3
    data = np.frombuffer(text, np.uint8)
    code_points = np.count_nonzero(data & 0xC0 != 0x80)
    spaces = np.count_nonzero((data == 32) | (data - np.uint8(9) < 5))
    upper, lower = (np.count_nonzero(data - np.uint8(first) < 26) for first in b"Aa")
    return (len(words), code_points - spaces, sum(text.count(s) for s in SYMBOLS.encode()), len(lines) - len(set(lines)),
            repeated, len(lines), upper, lower)


def measures(text: Column) -> Column:
    """Struct of the ``MEASURES`` of a text column; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure_text(t or b"") for t in texts], columns=MEASURES, dtype="int64")

    return measured(text.cast("binary"))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``measures`` and the bit mask ``failed_rules``.

    One row per row, repeated rows and null ids included.  Columns of ``docs``
    that have these names are replaced.
    """
    measured = docs.withColumn("measures", measures(F.col(text_col)))
    bits = " + ".join(f"IF({_inside(rule)}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES.values()))
    return measured.withColumn("failed_rules", F.expr(bits))


def _inside(rule: str) -> str:
    """The rule's condition with its measures read from the struct."""
    return " ".join(f"measures.{word}" if word in MEASURES else word for word in rule.split())


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def fails(rules: list[str], failed_rules: str = "failed_rules") -> Column:
    """Whether a document of the ledger fails one of the rules."""
    return F.col(failed_rules).bitwiseAND(F.lit(mask(rules))) != 0


def ablations(ledger_rows: DataFrame, policies: dict[str, list[str]] = POLICIES) -> DataFrame:
    """``(policy, rule, n_failed, n_only)``: per policy and rule, the documents
    that fail the rule, and those that only this rule of the policy rejects.
    Rules that no document fails have zeros; an empty ledger gives no rows."""
    masks = ledger_rows.groupBy("failed_rules").agg(F.count("*").alias("n"))
    table = F.explode(F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                                         F.lit(mask([rule])).cast("long").alias("bit"),
                                         F.lit(mask(rules)).cast("long").alias("all"))
                                for policy, rules in policies.items() for rule in rules]))
    failed = F.col("failed_rules").bitwiseAND(F.col("r.all"))
    return (masks.withColumn("r", table).groupBy("r.policy", "r.rule")
            .agg(F.sum(F.when(failed.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(failed == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
