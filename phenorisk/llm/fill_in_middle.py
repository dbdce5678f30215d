"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) for training left-to-right models to infill text.

Each text is split at two random positions, and its middle is moved to the end, with sentinels marking the segments.
Random values are derived from the document id, so the output is deterministic. Python only locates the cut points,
vectorized over the bytes of a batch; the texts are assembled in the JVM, and no shuffle is needed.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    greatest,
    lit,
    octet_length,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from phenorisk.llm.swar import Utf8Words
from phenorisk.llm.text import null_to_empty, seeded_digest, slice_batches

PLAIN, PSM, SPM = "plain", "psm", "spm"

UNITS = ("line", "character")

_CUT_COLUMNS = ("n", "prefix_end", "middle_end", "prefix_chars", "middle_chars")
# Small enough for the machine words and their bitmasks to fit in the CPU cache.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class InfillingConfig:
    # Texts are split at boundaries of this unit. A line includes its trailing newline.
    unit: str = "line"
    # Percentage of texts to transform, and percentage of those that use suffix-first (SPM) order.
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of {UNITS}.")
        pairs = list(product(self.sentinels, repeat=2))
        is_nested = sum(left in right for left, right in pairs) > len(self.sentinels)
        if is_nested or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError(
                "Sentinels must not contain or overlap each other, or a text could not be restored."
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def locate_cuts(texts: pa.Array, random_values: np.ndarray, unit: str) -> np.ndarray:
    """Compute cut points from two rows of ``random_values``.

    Returns one row per ``_CUT_COLUMNS`` field and one column per text. End positions are byte offsets within each text.
    """
    words = Utf8Words(texts)
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    char_ends = words.character_ends()
    unit_ends = words.line_ends() if unit == "line" else char_ends
    # A text's last byte always ends a unit, even if it is not marked as a boundary.
    unit_offsets = unit_ends.count_before(starts)
    num_units = (
        unit_ends.count_before(np.maximum(starts, ends - 1))
        - unit_offsets
        + (ends > starts)
    )

    cut_indices = np.sort(random_values % (num_units + 1), axis=0)
    cuts = np.where(cut_indices > 0, ends, starts)
    is_interior = (0 < cut_indices) & (cut_indices < num_units)
    cuts[is_interior] = (
        unit_ends.positions_of((unit_offsets + cut_indices - 1)[is_interior]) + 1
    )
    lengths = np.diff(char_ends.count_before(np.vstack([starts, cuts])), axis=0)
    return np.vstack([num_units, cuts - starts, lengths])


def fill_in_middle(
    docs_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to ``text`` and add ``n`` (the unit count), ``form``, ``prefix_chars`` and ``middle_chars``.

    The first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>`` determine the two cut points, whether the text is
    transformed, and its form: ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle). Any segment may be
    empty.

    Texts that are not sampled, are empty or already contain a sentinel stay ``plain``, with null lengths. Null texts
    become empty strings, and cut points can fall anywhere in a text of any length. Rows with the same id get the same
    random values, and a null id is hashed as an empty string. Other columns pass through unless their name collides
    with an output column. Empty input produces empty output.
    """

    @arrow_udf(f"struct<{', '.join(f'{name} long' for name in _CUT_COLUMNS)}>")
    def compute_cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        results = [np.empty((len(_CUT_COLUMNS), 0), np.int64)]
        for batch in slice_batches(
            [pa.record_batch({"text": texts, "first": first, "second": second})],
            "text",
            _SLICE_BYTES,
        ):
            results.append(
                locate_cuts(
                    batch["text"],
                    np.stack([batch["first"], batch["second"]]),
                    config.unit,
                )
            )
        return pa.StructArray.from_arrays(list(np.hstack(results)), _CUT_COLUMNS)

    def get_random(index: int) -> Column:
        return conv(substring("digest", 8 * index + 1, 8), 16, 10).cast("long")

    text = col("text")
    cuts = col("cuts")
    form = col("form")
    is_ineligible = greatest(text == "", *map(text.contains, config.sentinels))
    form_expr = when(
        is_ineligible | (get_random(2) % 100 >= config.percent), PLAIN
    ).otherwise(
        when(get_random(3) % 100 < config.suffix_first_percent, SPM).otherwise(PSM)
    )
    output_cols = {
        "text": _format_fim_text(text, cuts, form, config),
        "n": cuts["n"],
        "form": form,
        **{
            name: when(form != PLAIN, cuts[name])
            for name in ("prefix_chars", "middle_chars")
        },
    }
    passthrough = struct(
        *(f"`{name}`" for name in docs_df.drop(*output_cols).columns)
    ).alias("others")
    df = docs_df.select(
        passthrough,
        null_to_empty("text").alias("text"),
        seeded_digest(config.seed, "doc_id").alias("digest"),
    )
    cuts_df = df.withColumns(
        {
            "form": form_expr,
            "cuts": compute_cuts(text.cast("binary"), get_random(0), get_random(1)),
        }
    )
    return cuts_df.select(
        "others.*", *(column.alias(name) for name, column in output_cols.items())
    )


def _format_fim_text(
    text: Column, cuts: Column, form: Column, config: InfillingConfig
) -> Column:
    def build_segment(sentinel: str, start: Column, end: Column) -> Column:
        return concat(
            lit(sentinel),
            substr(text.cast("binary"), start + 1, end - start).cast("string"),
        )

    prefix = build_segment(config.prefix_mark, lit(0), cuts["prefix_end"])
    middle = build_segment(config.middle_mark, cuts["prefix_end"], cuts["middle_end"])
    suffix = build_segment(config.suffix_mark, cuts["middle_end"], octet_length(text))
    suffix_first = when(form == SPM, concat(suffix, prefix, middle))
    return suffix_first.when(form == PSM, concat(prefix, suffix, middle)).otherwise(
        text
    )


def restored(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert :func:`fill_in_middle`, recovering the original text from only the transformed text and its form."""
    outer, middle = (
        substring_index(text, config.middle_mark, side) for side in (1, -1)
    )

    def extract_span(sentinel: str, end_sentinel: str) -> Column:
        return substring_index(substring_index(outer, sentinel, -1), end_sentinel, 1)

    marks = config.prefix_mark, config.suffix_mark
    return when(form == PLAIN, text).otherwise(
        concat(extract_span(*marks), middle, extract_span(*reversed(marks)))
    )
