"""Text quality by weak supervision, in Spark expressions only.

Rules vote good or bad on a text, or abstain.  Expectation-maximisation over the counts
of vote patterns estimates how often each rule is right, without labels.  A text is kept
if its posterior probability of being good is high enough, not if it passes every rule.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.expressions import bind, run_hashes, words

SYMBOLS = "#*$%&|<>"
RUN = 5


def _repeated_words(found: Column) -> Column:
    """Words that lie in a run of five words which occurs at least twice."""
    def of_sorted(runs: Column) -> Column:
        equal = lambda h, i: F.coalesce(F.get(runs, i)["h"] == h, F.lit(False))
        place = lambda r, i: F.when(equal(r["h"], i - 1) | equal(r["h"], i + 1), r["i"])
        return F.aggregate(
            F.sort_array(F.array_compact(F.transform(runs, place))),
            F.struct(F.lit(0).alias("n"), F.lit(-RUN).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(RUN), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bind(placed, of_sorted)).otherwise(0)

    return F.when(F.size(found) > RUN, bind(run_hashes(found, RUN), covered)).otherwise(0).cast("bigint")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and what the rules look at, of every row's whole text (null: none)."""
    text = F.coalesce("text", F.lit(""))
    filled = lambda line: F.rlike(line, F.lit("[^ \\t-\\r]"))
    count = lambda chars: F.regexp_count(text, F.lit(f"[{chars}]")).cast("bigint")
    measured = lambda found, lines: F.struct(
        F.size(found).cast("bigint").alias("n_words"),
        F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
        _repeated_words(found).alias("n_repeat_words"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        count(SYMBOLS).alias("n_symbols"),
        count("A-Z").alias("n_capitals"),
        count("!?").alias("n_shouts"),
        F.regexp_count(text, F.lit("([!-/:-@])\\1")).cast("bigint").alias("n_doubled_marks"),
    )
    lines = F.filter(F.split(text, "\n"), filled)
    row = bind(words(text), lambda found: bind(lines, lambda kept: measured(found, kept)))
    # A generator keeps the optimizer from working the row out again for each of its columns.
    return docs.select("doc_id", F.inline(F.array(row)))


def rules() -> dict[str, Column]:
    """Votes on the measures of a text: 1 good, 0 bad, null abstains."""
    a_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    vote = lambda x, good, bad: F.when(x <= good, 1).when(x > bad, 0)
    length = a_word("word_chars")
    return {
        "long_enough": F.when(F.col("n_words") < 10, 0).when(F.col("n_words") >= 50, 1),
        "word_length": F.when((length < 2.5) | (length > 12), 0).when(length.between(3, 10), 1),
        "few_symbols": vote(a_word("n_symbols"), 0.05, 0.2),
        "new_lines": vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.05, 0.3),
        "new_phrases": vote(a_word("n_repeat_words"), 0.05, 0.2),
        "few_capitals": vote(F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), 0.15, 0.4),
        "few_shouts": vote(a_word("n_shouts"), 0.05, 0.3),
        "single_marks": vote(a_word("n_doubled_marks"), 0.05, 0.2),
    }


def weights(parameters: dict[str, tuple[float, float]]) -> dict[str, tuple[float, float]]:
    """How much a bad and a good vote of each rule add to the log-odds that a text is good.

    parameters: per rule how likely it votes right on good and on bad texts.
    """
    return {
        rule: (math.log((1 - right) / wrong), math.log(right / (1 - wrong)))
        for rule, (right, wrong) in parameters.items()
    }


def estimate(votes: DataFrame, names: list[str], rounds: int = 50) -> tuple[dict[str, tuple[float, float]], float]:
    """Rule accuracies and the share of good texts, by expectation-maximisation.

    Spark counts the vote patterns of all texts, at most 3 ** rules of them; the rounds
    then work on these counts.  A good vote is never held to speak against a text, which
    tells the two kinds apart.  Without rows the start values stay.
    """
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*names).count().collect()]
    parameters, prior = {name: (0.98, 0.3) for name in names}, 0.6
    total = sum(count for _, count in patterns)
    for _ in range(rounds if total else 0):
        steps = list(weights(parameters).values())
        # Per rule and kind of text (bad, good): texts it votes on, and right votes; smoothed.
        said = [[5.0, 5.0] for _ in names]
        right = [[4.0, 4.0] for _ in names]
        good_texts = 0.0
        for pattern, count in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                step[vote] for step, vote in zip(steps, pattern, strict=True) if vote is not None
            )
            good = count / (1 + math.exp(-odds))
            good_texts += good
            for rule, vote in enumerate(pattern):
                if vote is not None:
                    for kind, mass in enumerate((count - good, good)):
                        said[rule][kind] += mass
                        right[rule][kind] += mass * (vote == kind)
        prior = min(0.99, max(0.01, good_texts / total))
        for i, name in enumerate(names):
            on_bad, on_good = (min(0.99, max(0.01, r / s)) for r, s in zip(right[i], said[i], strict=True))
            parameters[name] = (on_good, min(0.99, max(on_bad, 1.005 - on_good)))
    return parameters, prior


def posterior(parameters: dict[str, tuple[float, float]], prior: float) -> Column:
    """Probability that a text is good, given the columns with its votes."""
    steps = [
        F.when(F.col(rule) == 1, good).when(F.col(rule) == 0, bad).otherwise(0.0)
        for rule, (bad, good) in weights(parameters).items()
    ]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, steps, F.lit(math.log(prior / (1 - prior))))))


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The measures of every row, its votes, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    docs: doc_id and text; others are not read.  A null text has no words.  Texts of under
    ten words and those of which over a fifth repeats fail whatever the votes.
    """
    votes = rules()
    measured = measures(docs).checkpoint().select("*", *[v.alias(name) for name, v in votes.items()])
    parameters, prior = estimate(measured, list(votes))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.withColumns({"quality": posterior(parameters, prior), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
