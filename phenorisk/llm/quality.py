"""Quality rules whose limits adapt to each language and source. Only built-in functions are used.

What is ordinary for source code or for German would be suspect in English news, so the limits follow the group.
Each signal is sketched per language and source, and a document is rejected if one lies far outside the usual range of
its own group. Unlike a cut at a percentile, that rejects nothing in a clean source, and much in a dirty one.

Both the range and the margin beyond it come from the sketches. Every group's sketch is merged with a fixed weight of
its language's, and that with as much of the corpus's. So a group is judged the more by its own texts the more it has.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bit_count,
    col,
    collect_list,
    concat_ws,
    flatten,
    get,
    greatest,
    grouping_id,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from phenorisk.llm import sketches
from phenorisk.llm.shuffles import join_lookup_table
from phenorisk.llm.text import WORD_PATTERN, null_to_empty, split_words
from phenorisk.sources.scratch import checkpoint, new_run_folder

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class OutlierFence:
    """Rejects documents in which ``count / per`` lies more than ``width`` spreads beyond their group's usual range.

    That range leaves out a ``tail`` of the texts at each end. The spread is its width, plus the step that one more
    count makes in a text of the group's median length, since most texts have none at all of some signals.
    """

    count: str
    per: str
    tail: float = 0.25
    width: float = 4.0
    both_sides: bool = False

    def signal(self) -> Column:
        return try_divide(self.count, self.per)

    def limits(self, signals: Column, lengths: Column) -> Column:
        """The ``low`` and ``high`` limit, from a group's sketches of the signal and of what it is counted per."""
        low = sketches.quantile(signals, self.tail)
        high = sketches.quantile(signals, 1 - self.tail, upper_edge=True)
        margin = self.width * (high - low + 1 / sketches.quantile(lengths, 0.5))
        return struct(
            (low - margin if self.both_sides else lit(0.0)).alias("low"),
            (high + margin).alias("high"),
        )


FENCES = {
    "word_length": OutlierFence("word_chars", "n_words", both_sides=True),
    "symbols": OutlierFence("n_symbols", "n_words"),
    "capitals": OutlierFence("n_capitals", "word_chars"),
    # Repeats are rare in good texts but come in lumps, so their quartiles say nothing of how far they usually go.
    "repeated_lines": OutlierFence("n_dup_lines", "n_lines", tail=0.05),
    "repeated_words": OutlierFence("n_repeat_words", "n_words", tail=0.02),
}

# A group's language, and a language's corpus, weigh in as this many texts.
PRIOR_DOC_COUNT = 50


def _words_in_repeated_windows(windows: Column) -> Column:
    """How many words the windows cover that occur twice or more, given all windows sorted by their words."""

    def equals_next(i: Column) -> Column:
        same = lit(True)
        for word in reversed(range(_WINDOW_WORDS)):
            same &= get(windows, i)[f"word{word}"] == get(windows, i + 1)[f"word{word}"]
        return same

    def covered_by_pair(i: Column) -> Column:
        return array(
            *(
                windows[i + later]["start"] + word
                for later in (0, 1)
                for word in range(_WINDOW_WORDS)
            )
        )

    pairs = F.filter(sequence(lit(0), size(windows)), equals_next)
    return size(array_distinct(flatten(transform(pairs, covered_by_pair))))


def _count_signals(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The counts of every text, beside its ``group`` and the ``carried`` columns as the struct ``row``.

    Each count is made within its row, in time n log n, so no word is ever shuffled.
    """

    def characters_in(pattern: str) -> Column:
        return length("text") - length(regexp_replace("text", pattern, ""))

    split = docs.select(
        struct(carried).alias("row"),
        struct("lang", "source").alias("group"),
        null_to_empty("text").alias("text"),
        split_words("text").alias("words"),
        F.filter(
            F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    window_count = greatest(size("words") - (_WINDOW_WORDS - 1), lit(0))
    shifted = (
        F.slice("words", word + 1, window_count).alias(f"word{word}")
        for word in range(_WINDOW_WORDS)
    )
    starts = F.slice(sequence(lit(0), window_count), 1, window_count).alias("start")
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": characters_in(_SYMBOL_PATTERN),
        "n_capitals": characters_in(r"\p{Lu}+"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(col("windows")),
    }
    with_windows = split.withColumn("windows", sort_array(arrays_zip(*shifted, starts)))
    counted = with_windows.select(
        "row",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _build_quantile_sketches(
    signals: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """The ``sketches`` of some values for each group, at ``level`` 1 for each language, and at 2 for the corpus.

    Weights are summed bucket by bucket before they are collected, so a large group costs its task no more.
    """
    entry = ["name", "bucket"]
    group = ["lang", "source"]
    buckets = (
        struct(
            lit(name).alias("name"), sketches.bucket_index(values[name]).alias("bucket")
        )
        for name in values
    )
    counts = (
        signals.select("group.*", inline(array(*buckets)))
        .groupBy(*group, *entry)
        .count()
    )
    levels = counts.groupingSets(
        [[*group[:kept], *entry] for kept in (2, 1, 0)], *group, *entry
    )
    weights = levels.agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("count").cast("double").alias("weight"),
    )
    lists = (
        collect_list(when(col("name") == name, struct("bucket", "weight"))).alias(name)
        for name in values
    )
    return checkpoint(
        weights.groupBy("level", *group).agg(struct(*lists).alias("sketches"))
    )


def _compute_group_limits(
    signals: DataFrame, fences: Mapping[str, OutlierFence]
) -> DataFrame:
    """The ``limits`` of every ``group``, by fence, from the texts that pass the base rules."""
    values = {name: fence.signal() for name, fence in fences.items()} | {
        f.per: col(f.per) for f in fences.values()
    }
    sketched = _build_quantile_sketches(signals.filter("NOT base_failed"), values)
    language = struct("lang").alias("language")
    blends = (
        sketches.merge_sketches(
            col("sketches")[n], col("wider")[n], PRIOR_DOC_COUNT
        ).alias(n)
        for n in values
    )
    blended = struct(*blends)

    in_corpus = sketched.filter("level = 1").withColumn(
        "wider", sketched.filter("level = 2").select("sketches").scalar()
    )
    groups = sketched.filter("level = 0").select(
        struct("lang", "source").alias("group"), language, "sketches"
    )
    in_language = join_lookup_table(
        groups, in_corpus.select(language, blended.alias("wider")), "language", "group"
    )
    limits = (
        fence.limits(col("own")[name], col("own")[fence.per]).alias(name)
        for name, fence in fences.items()
    )
    return in_language.withColumn("own", blended).select(
        "group", struct(*limits).alias("limits")
    )


def _apply_quality_rules(
    signals: DataFrame, fences: Mapping[str, OutlierFence]
) -> DataFrame:
    def is_crossed(name: str) -> Column:
        return (
            ~fences[name]
            .signal()
            .between(col("limits")[name]["low"], col("limits")[name]["high"])
        )

    joined = join_lookup_table(
        signals, _compute_group_limits(signals, fences), "group", "row.doc_id"
    )
    judged = joined.withColumn(
        "outliers", array_compact(array(*(when(is_crossed(n), n) for n in fences)))
    )
    return judged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def compute_quality_limits(
    docs: DataFrame, fences: Mapping[str, OutlierFence] = FENCES
) -> DataFrame:
    """For each ``lang`` and ``source`` with a text that passes the base rules, every fence's ``low`` and ``high``."""
    return _compute_group_limits(checkpoint(_count_signals(docs)), fences).select(
        "group.*", "limits.*"
    )


def evaluate_quality(
    docs: DataFrame, fences: Mapping[str, OutlierFence] = FENCES
) -> DataFrame:
    """For every row: ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and the ``outliers`` among its signals.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words`` the words in
    3-word windows that occur twice or more. A text with under 50 words, or with more than half of them repeated, is
    ``base_failed`` in any group. The others are kept unless they cross one of the ``fences``.

    A null or empty text has all counts 0 and fails; long texts are counted whole. A null language or source is one
    like any other. A signal exactly on its fence passes. Repeated rows and those without an id all count and are all
    returned. Other columns are ignored, and no rows give no rows.
    """
    judged = _apply_quality_rules(checkpoint(_count_signals(docs)), fences)
    return judged.select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    docs: DataFrame, fences: Mapping[str, OutlierFence] = FENCES
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality`` keeps.

    Rows are written to the shared folder beside their counts, so they are counted once and meet only their limits.
    """
    folder = new_run_folder(docs.sparkSession)
    _count_signals(docs, carried="*").write.parquet(folder)
    return (
        _apply_quality_rules(docs.sparkSession.read.parquet(folder), fences)
        .filter("kept")
        .select("row.*")
    )
