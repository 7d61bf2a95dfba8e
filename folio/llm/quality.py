"""Quality filtering by weak supervision: rules vote good, bad or nothing, and a model learns how far to trust each.

Expectation-maximisation finds, without labels, how often each rule gives each vote
on good and on bad documents. A document is kept if it is more probably good than
not. Only the counts of the different vote patterns, at most 3 to the number of
rules, leave the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.rows import documents
from folio.session import fresh_dir

SYMBOLS = "#*$%&|<>"
SPACE_CHARS = " \t\n\v\f\r"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
#: Distinct words are counted anew in every stretch of so many words, as their share in a whole text falls with its length.
VOCABULARY_WINDOW = 100
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_letters")


@dataclass(frozen=True)
class Rule:
    """Votes good up to one value of a measure and bad from another on; between them, and without a value, it abstains."""

    name: str
    value: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.value)
        return F.when(value <= self.good, 1).when(value >= self.bad, -1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.15),
    Rule("repeated phrases", "n_repeat_words / n_words", 0.08, 0.3),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.1, 0.4),
    Rule("capitals", "try_divide(n_upper, n_letters)", 0.1, 0.3),
    Rule("other characters", "1 - n_letters / n_bytes", 0.3, 0.45),
    Rule("vocabulary", "1 - n_distinct_words / n_words", 0.5, 0.85),
    Rule("shortness", "1 / n_words", 0.04, 0.08),
)


def _repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside stretches of ``size`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen, again = set(), set()
    for window in windows:
        (again if window in seen else seen).add(window)
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.array([i for i, window in enumerate(windows) if window in again])
    covered[at] += 1
    covered[at + size] -= 1
    return int((np.cumsum(covered) > 0).sum())


def _distinct_words(words: list[bytes]) -> int:
    """Distinct words of each stretch of VOCABULARY_WINDOW words, summed over the whole text."""
    return sum(len(set(words[i : i + VOCABULARY_WINDOW])) for i in range(0, len(words), VOCABULARY_WINDOW))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The MEASURES of a text, and its length in UTF-8 bytes last."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACE_CHARS)]
    return (
        len(words), len(text) - sum(map(text.count, SPACE_CHARS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        _repeated_words(words), len(lines), _distinct_words(words), len(data) - len(data.translate(None, UPPER)),
        len(data) - len(data.translate(None, LETTERS)), len(data),
    )


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the measures of every whole text; a null text has no words.

    The hash tells rows apart that have no id or the same one.
    """
    names = [*MEASURES, "n_bytes"]

    def run(batches):
        for batch in batches:
            rows = np.array([measure_text(text) for text in batch["text"].to_pylist()], np.int64).reshape(-1, len(names))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]} | {name: rows[:, i].copy() for i, name in enumerate(names)})

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, ", ".join(f"{name} long" for name in ["doc_id", "text_hash", *names]))


def fit_votes(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[float, np.ndarray]:
    """Learn from vote patterns (-1, 0 or 1 for each rule) and how many documents have each.

    Returns the log-odds of good before any vote, and what each vote of each rule adds
    to them: an array of rules by votes -1, 0, 1. Each rule knows one kind of fault, so
    the start takes a document for bad if any rule says so.
    """
    good = np.where((votes < 0).any(1), 0.1, 0.9)
    chosen = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(float)  # pattern, rule, vote
    prior, added = 0.0, np.zeros(chosen.shape[1:])
    for _ in range(steps):
        weights = np.stack([good * counts, (1 - good) * counts])
        rates = np.einsum("cp,prv->crv", weights, chosen) + 1
        rates /= rates.sum(2, keepdims=True)
        prior = float(np.log((weights[0].sum() + 1) / (weights[1].sum() + 1)))
        added = np.log(rates[0] / rates[1])
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", chosen, added), -50, 50)))
    return prior, added


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, text_hash, the measures, quality (probability of being good) and kept, from a model fitted on all of ``docs``.

    A text of fewer than ten words, or with over a fifth of its words in repeated
    stretches of five, fails outright: base_failed is true, and it is not kept. An
    empty table gives an empty result. The measures are saved in the shared folder, as both
    the model and the verdicts need them.
    """
    path = fresh_dir(docs.sparkSession, "text-measures")
    measure(docs).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path).withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
    names = [f"vote_{i}" for i in range(len(rules))]
    voted = measured.withColumns({name: F.when(F.col("n_words") > 0, rule.vote()).otherwise(-1) for name, rule in zip(names, rules)})
    patterns = voted.groupBy(*names).count().collect()
    table = np.array([tuple(row) for row in patterns], np.int64).reshape(-1, len(rules) + 1)
    prior, added = fit_votes(table[:, :-1], table[:, -1])
    odds = F.lit(prior)
    for name, (bad, none, good) in zip(names, added.tolist()):
        odds = odds + F.when(F.col(name) < 0, bad).when(F.col(name) > 0, good).otherwise(none)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def quality_report(spark, root: str) -> DataFrame:
    """Which documents of the corpus are worth keeping, with the measures behind the verdict."""
    return judge(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
