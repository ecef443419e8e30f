"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is
a bit mask applied afterwards, without reading the texts again, and the effect
of leaving out one rule is a bitwise aggregate over the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from discflow.llm.statistics import counts_of

# Each rule is a condition over the counts that holds for a failed document.
# The order fixes the bits: append new rules, never reorder.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capital_words > n_words",
    "echoed_words": "5 * n_echo_words > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them goes."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[rule] for rule in self.rules)


BASE_POLICY = Policy("base", 1, ("few_words", "repeated_passages"))
WEB_POLICY = Policy("web", 1, tuple(RULES))


def failure_bits() -> Column:
    """One bit per failed rule, over the columns of text counts."""
    bits = F.lit(0).cast("long")
    for name, condition in RULES.items():
        bits = bits.bitwiseOR(F.when(F.expr(condition), BITS[name]).otherwise(0).cast("long"))
    return bits


def ledger(documents: DataFrame) -> DataFrame:
    """doc_id, the counts of each whole text, and ``failed_bits``.

    Null text counts as empty and fails ``few_words``. Repeated rows give
    repeated ledger rows; an empty table gives an empty ledger. Columns other
    than doc_id and text are ignored.
    """
    measured = documents.select("doc_id", counts_of(F.col("text")).alias("c")).select("doc_id", "c.*")
    return measured.withColumn("failed_bits", failure_bits())


def apply_policy(rows: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``kept``: no rule of the policy failed."""
    return rows.withColumn("kept", F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it
    rejects, which are the ones gained by leaving it out."""
    failed = F.col("failed_bits").bitwiseAND(F.lit(policy.mask))
    sums = [F.struct(
        F.lit(rule).alias("rule"),
        F.count_if(failed.bitwiseAND(F.lit(BITS[rule])) != 0).alias("n_failed"),
        F.count_if(failed == BITS[rule]).alias("n_failed_alone"),
    ) for rule in policy.rules]
    return rows.agg(F.array(*sums).alias("r")).select(F.inline("r"))


def keep_good(documents: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """The documents that pass the policy, with their columns unchanged.

    The verdict is computed beside each row, so nothing is shuffled or joined
    and rows with equal ids are judged one by one.
    """
    row = F.struct(*[F.col(name) for name in documents.columns]).alias("row")
    judged = documents.select(row, counts_of(F.col("text")).alias("c")).select("row", "c.*")
    return judged.where(failure_bits().bitwiseAND(F.lit(policy.mask)) == 0).select("row.*")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of ``documents`` with the verdicts of both policies."""
    rows = apply_policy(ledger(spark.read.parquet(f"{data_dir}/documents.parquet")), WEB_POLICY)
    base = F.col("failed_bits").bitwiseAND(F.lit(BASE_POLICY.mask)) != 0
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed_bits", "n_lines", "n_capital_words",
        "n_echo_words")
