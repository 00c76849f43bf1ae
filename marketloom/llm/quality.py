"""Score text quality with weak supervision, using only built-in Spark functions.

Each rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation uses the agreement
between rules to estimate each rule's accuracy on good and bad texts (Dawid and Skene, 1979). Documents are then
classified by their posterior probability of being good, so a single noisy rule cannot reject a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketloom.llm.documents import select_id_and_text, let
from marketloom.sources.scratch import materialize

MAX_RULES = 12
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
_WORD_CHAR = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes bad or good when ``signal`` meets the corresponding SQL condition.

    It abstains if neither condition holds or the signal is null.
    """

    name: str
    signal: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.signal} {self.bad} THEN -1 WHEN {self.signal} {self.good} THEN 1 ELSE 0 END"


RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good="< 0.02", bad="> 0.1"
    ),
    QualityRule(
        "letters", "try_divide(n_letters, word_chars)", good="> 0.9", bad="< 0.6"
    ),
    QualityRule(
        "punctuation",
        "try_divide(n_punctuation, word_chars)",
        good="< 0.08",
        bad="> 0.15",
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, n_letters)", good="< 0.1", bad="> 0.3"
    ),
    QualityRule(
        "exclamations",
        "try_divide(n_exclamations, n_words)",
        good="< 0.02",
        bad="> 0.2",
    ),
    QualityRule(
        "odd_words", "try_divide(n_odd_words, n_words)", good="< 0.1", bad="> 0.25"
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good="BETWEEN 4 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "finished_lines",
        "try_divide(n_finished_lines, n_lines)",
        good="> 0.8",
        bad="< 0.3",
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good="< 0.1", bad="> 0.3"
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        good="< 0.15",
        bad="> 0.3",
    ),
    QualityRule(
        "vocabulary",
        "try_divide(n_distinct_words, sqrt(n_words))",
        good="> 5",
        bad="< 3",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy on good and bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-likelihood ratios of each rule's good and bad votes.

        Ratios are clipped to zero for rules that perform worse than chance, so their votes are never inverted.
        """
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.maximum(np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)), 0),
            np.minimum(np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad), 0),
        )

    def posterior(self, votes_expr: str) -> str:
        """Build a SQL expression for the probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.evidence()
        terms = [
            f"CASE {votes_expr}[{index}] WHEN 1 THEN {good_weight:.17e} WHEN -1 THEN {bad_weight:.17e} ELSE 0 END"
            for index, (good_weight, bad_weight) in enumerate(
                zip(good_weights, bad_weights)
            )
        ]
        return f"1 / (1 + exp(-({prior:.17e} + {' + '.join(terms)})))"


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_signals`` columns plus ``base_failed``, ``votes``, ``quality_probability`` and ``kept``.

    A text fails the base check if it has fewer than 50 words or more than half of them are in repeated trigrams.
    Other texts are kept if their probability is at least ``min_probability``. Null texts have no words and so fail.
    Duplicate rows and null ids are scored normally, empty input returns no rows, and other columns are ignored.
    """
    votes_df = materialize(compute_text_signals(docs)).selectExpr(
        "*",
        f"{BASE_FAILURE_CONDITION} AS base_failed",
        f"array({', '.join(rule.vote for rule in rules)}) AS votes",
    )
    scored = votes_df.withColumn(
        "quality_probability",
        F.expr(fit_label_model(votes_df, rules).posterior("votes")),
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[QualityRule] = RULES, max_iterations: int = 200
) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` of all documents.

    Documents are grouped by vote pattern, so at most ``3 ** len(rules)`` rows are collected. Pseudo-counts that
    favour correct votes stabilise the fit on very small corpora.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules are supported")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
    counts = np.array([count for _, count in patterns], float)
    is_good_vote = votes > 0
    is_bad_vote = votes < 0
    has_vote = votes != 0

    posterior = 0.5 ** is_bad_vote.sum(axis=1) ** 2
    for _ in range(max_iterations):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            rules,
            good_share=(good_counts.sum() + 8) / (counts.sum() + 10),
            accuracy_on_good=(good_counts @ is_good_vote + 9.5)
            / (good_counts @ has_vote + 10),
            accuracy_on_bad=(bad_counts @ is_bad_vote + 3)
            / (bad_counts @ has_vote + 10),
        )
        prior, good_weights, bad_weights = model.evidence()
        previous = posterior
        posterior = 1 / (
            1
            + np.exp(-(prior + is_good_vote @ good_weights + is_bad_vote @ bad_weights))
        )
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return model


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the quality rules, computed per row from the full text.

    Words are delimited by ASCII whitespace, and blank lines are not counted.
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "word_chars",
        "n_symbols": "regexp_count(marks, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
        "n_finished_lines": r"""size(filter(lines, line -> right(rtrim(line), 3) RLIKE r'[.!?:"”»。]\s*$'))""",
        "n_distinct_words": "size(array_distinct(words))",
        "n_letters": r"word_chars - regexp_count(marks, r'[^\p{L}\p{M}]')",
        "n_punctuation": r"regexp_count(marks, r'[^\p{L}\p{M}\p{N}]')",
        "n_capitals": r"regexp_count(marks, r'\p{Lu}')",
        "n_exclamations": "regexp_count(marks, '!')",
        "n_odd_words": rf"regexp_count(text, r'[!#-&*+/<=>@^_|~](?<!\p{{L}}!){_WORD_CHAR}*')",
    }
    signals_expr = let(
        f"struct({', '.join(f'bigint({expr}) AS {name}' for name, expr in count_exprs.items())})",
        words=f"regexp_extract_all(text, r'{_WORD_CHAR}+', 0)",
        word_chars="length(concat_ws('', words))",
        # Most characters are a-z, so extracting the other word characters once saves several passes over the text.
        marks=r"concat_ws('', regexp_extract_all(text, r'[^a-z\x20\x09-\x0D]+', 0))",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{_WORD_CHAR}')",
    )
    return (
        select_id_and_text(docs)
        .selectExpr("doc_id", f"{signals_expr} AS signals")
        .select("doc_id", "signals.*")
    )


def _count_repeated_words(words_expr: str) -> str:
    """Build a SQL expression that counts the words covered by a trigram occurring more than once.

    Each trigram's hash and position are packed into a single long and sorted to find candidate duplicates cheaply.
    Only those candidates are built as strings and compared.
    """
    trigram_expr = (
        f"concat_ws(' ', {words_expr}[at], {words_expr}[at + 1], {words_expr}[at + 2])"
    )
    return let(
        "size(array_distinct(flatten(transform(repeats, found -> array(found.at, found.at + 1, found.at + 2)))))",
        packed=f"""sort_array(transform(slice({words_expr}, 3, size({words_expr})),
            (third, at) -> shiftleft(bigint(hash({words_expr}[at], {words_expr}[at + 1], third)), 32) + at))""",
        suspects="""transform(
            filter(packed, (key, i) -> shiftright(key ^ get(packed, i - 1), 32) = 0
                                    OR shiftright(key ^ get(packed, i + 1), 32) = 0),
            key -> int(key & 4294967295))""",
        windows=f"sort_array(transform(suspects, at -> named_struct('phrase', {trigram_expr}, 'at', at)))",
        repeats="filter(windows, (own, i) -> own.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase))",
    )
