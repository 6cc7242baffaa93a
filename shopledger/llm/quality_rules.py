"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule. A policy is a named, versioned set of rules; it is
applied to the ledger with bitwise operations, so a new policy, or the question
what a rule contributes, never reads the texts again.

Only DataFrame functions are used.

Defined cases: a null text counts as empty and fails ``too_short``; repeated
rows are judged alike; an empty table gives an empty ledger; all input columns
pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import free_name, whole_text

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BULLETS, CUTS = ("-", "*", "\u2022"), ("...", "\u2026")

# Words that hardly any prose goes without, in English, German, Spanish and French.
COMMON = ("the be to of and that have with der die und in den von zu das de la que el en y a los le et les des un").split()

# Rule names in bit order, with the condition under which a document fails. New
# rules go to the end, so that stored ledgers keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeats_itself": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 40 * m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
    "few_letters": lambda m: 10 * m["n_letter_words"] < 8 * m["n_words"],
    "few_common_words": lambda m: m["n_common_words"] < 2,
    "bullet_lines": lambda m: 10 * m["n_bullet_lines"] > 9 * m["n_lines"],
    "cut_lines": lambda m: 10 * m["n_cut_lines"] > 3 * m["n_lines"],
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a name and version to record with the result."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_short", "repeats_itself"))
TRAINING = Policy("training", 2, tuple(RULES))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _number_of(values: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, test)).cast("long")


def _ends(text: Column, endings: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, [F.endswith(text, F.lit(e)) for e in endings])


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more.

    Windows are sorted by their hash, which brings equal ones together; the
    positions of those with an equal neighbour are then sorted again, and each
    adds the words up to the next one, three at most.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    repeated = _with(F.sort_array(windows), lambda s: F.filter(
        s, lambda w, i: (w["h"] == F.get(s, i - 1)["h"]) | (w["h"] == F.get(s, i + 1)["h"])))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    added = _with(starts, lambda p: F.transform(
        p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))))
    return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)


def measure(text: Column) -> Column:
    """What the rules judge, as one struct of counts."""
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    by_words = _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
        _number_of(w, lambda x: x.rlike("\\p{L}")).alias("n_letter_words"), _number_of(w, lambda x: x.isin(COMMON)).alias("n_common_words")))
    by_lines = _with(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _number_of(x, lambda line: F.substring(F.ltrim(F.translate(line, SPACES, " " * 6)), 1, 1).isin(*BULLETS)).alias("n_bullet_lines"),
        _number_of(x, lambda line: _ends(F.rtrim(F.translate(line, SPACES, " " * 6)), CUTS)).alias("n_cut_lines")))
    return _with(F.struct(by_words.alias("w"), by_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        m["l"]["n_lines"].alias("n_lines"), m["l"]["n_dup_lines"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words"), _count(text, UPPER).cast("long").alias("n_capitals"),
        *[m["w"][c].alias(c) for c in ("n_letter_words", "n_common_words")], *[m["l"][c].alias(c) for c in ("n_bullet_lines", "n_cut_lines")]))


def add_ledger(docs: DataFrame, column: str = "ledger", text: str = "text") -> DataFrame:
    """Add ``column``: a struct of ``measures`` and ``failed``, the bits of the rules that a document fails."""
    m = free_name(docs, "measures")
    bits = [F.when(fails(F.col(m)), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    measured = docs.withColumn(m, measure(whole_text(text)))
    ledger = F.struct(F.col(m).alias("measures"), failed.cast("long").alias("failed"))
    return measured.select(*[measured[f"`{c}`"] for c in docs.columns], ledger.alias(column))


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits is kept under the policy."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy, failed: str = "failed") -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per bit pattern, of which there are at most two
    to the number of rules, so the texts and even the documents are read once
    for any number of rules.
    """
    patterns = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(Policy("", 0, (r,)).mask).alias("bit")) for r in policy.rules])
    each = patterns.select("bits", "n", F.explode(rules).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this"))
