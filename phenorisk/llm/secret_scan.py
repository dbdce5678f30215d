"""Secret detection using regex patterns for known formats and a compression test for unknown ones.

An arbitrary key has no format to match, but unlike an identifier it does not resemble its context. Each candidate in
the statement after a sensitive keyword is appended to its context and compressed with zstandard, using a dictionary
of common identifiers. If it adds about as many bytes as a random string of the same length and alphabet would, it is
reported as ``novel``. The entire body of a PEM key is reported if any of its lines passes this test.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

# (kind, regex, minimum length). The capture group holds the secret.
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in _SECRET_PATTERNS)
NOVEL = "novel"

# Keywords that typically precede a credential.
_SENSITIVE_KEYWORDS = (
    "(?i:(?:apikey|auth|authorization|bearer|cookie|credential|key|pass|passphrase|passwd|password|pwd|salt|secret"
    "|session|signature|token)s?)"
)
# Match a keyword, standalone or within an identifier, or the username in a URL.
_SENSITIVE_WORD = (
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])){_SENSITIVE_KEYWORDS}(?![a-z])"
)
_URL_USER = r"://[\w.-]++:"
_SECRET_CONTEXT_PATTERN = re.compile(f"{_SENSITIVE_WORD}|{_URL_USER}", re.ASCII)
# A looser version of the pattern above, compatible with Arrow's regex engine.
_SECRET_CONTEXT_PREFILTER = rf"{_SENSITIVE_KEYWORDS}[^a-z]|://[\w.-]+:"
_CANDIDATE_PATTERN = re.compile(
    r"[\w+/~!$%^*#-]+(?:\.[\w+/~!$%^*#-]+)*(?:=+(?![\w\"']))?", re.ASCII
)
# A digit next to a letter, or an inner uppercase letter that does not start a word. Words and numbers have neither.
_MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z](?![a-z]{2})")
_EMAIL_HOST_PATTERN = re.compile(r"(?<=@)[a-z0-9-]++\.[a-z]")
# Allowed between an assignment operator and its value: whitespace, quotes, brackets and line continuation markers.
_VALUE_PREFIX = r"""(?:[\s"'`(\[\\|>]|[+-](?=\s))*+"""
# A statement ends at the end of the sentence or line, unless a value is still expected at the break.
_STATEMENT_PATTERN = re.compile(
    rf"(?:(?:[:=]|(?i:bearer)){_VALUE_PREFIX}|[(\[\\]\s*+|[^\n.!?]|[.!?](?!\s))*+[.!?]?",
    re.ASCII,
)
# A value assigned to a sensitive name, or after "Bearer" or a URL username, is a candidate even if it is a plain word.
_ASSIGNMENT_SUFFIX = r"""[\w.-]*+(?P<assigned>["'\]]*+[ \t]*+(?::[ \t]++\w++[ \t]++(?==))?[:=]++(?!//))?"""
_SECRET_PREFIX_PATTERN = re.compile(
    rf"(?:(?P<named>(?i:bearer)\s|{_URL_USER}(?![0-9]{{1,5}}/))|{_SENSITIVE_WORD}{_ASSIGNMENT_SUFFIX}){_VALUE_PREFIX}",
    re.ASCII,
)
# Declaration keywords that mark the next string as an identifier defined in the text.
_DEFINERS = tuple(
    f"{word} " for word in "class const def fn func function import let var".split()
)

# Separator between PEM lines, which may be indented, commented out or written as string literals.
_PEM_SEPARATOR = r"""(?:\\+[nrt]|[\s"',#>*\\]|(?:\+|//)(?=[\s"']))"""
_BASE64 = "[A-Za-z0-9+/=]"
_PEM_LINE_PATTERN = re.compile(rf"{_PEM_SEPARATOR}*+({_BASE64}+)", re.ASCII)
# Captures the body after any headers: full lines, then an optional short line and checksum. END may be missing.
# Headers stop at the next BEGIN, so no line is scanned for more than one key.
_PEM_KEY_PATTERN = re.compile(
    rf"BEGIN (?![\w ]{{0,40}}PUBLIC)[\w ]{{0,40}}(?i:key)(?: BLOCK| V1)? ?-*+"
    rf"(?:{_PEM_SEPARATOR}|[A-Za-z-]++: (?:(?!BEGIN )[^\n\\])*+)*+"
    rf"((?:{_PEM_SEPARATOR}*+{_BASE64}{{16,}}+)++"
    rf"""(?:{_PEM_SEPARATOR}++{_BASE64}++(?=[ \t]*+(?:[\r\n\\"']|----|\Z)))?(?:{_PEM_SEPARATOR}++={_BASE64}{{4}})?)""",
    re.ASCII,
)

# Words commonly used in identifiers.
COMMON_IDENTIFIERS = tuple(
    """access account address admin algorithm application array attribute authentication authorization base buffer
    builder cache callback certificate check class client code config configuration connection content context
    controller count create credential current data database decode decrypt default delete description encode
    encrypt environment error event exception expiration expired factory field file filter format from function
    generate handler hash header identifier index initialize input instance invalid item length list load local
    login manager message method model module name number object options output parameter parse password path
    placeholder policy private process production property provider public query random read refresh request required
    reset resolve resource response result secret secure security server service session settings signature source
    state status storage store string system timeout token type update user validate value variable verify version
    with write your""".split()
)

# Higher levels select matches by estimated cost and skip short matches when the context is small.
_COMPRESSION_LEVEL = 9
# Blocks that would shrink by only a few bytes are stored uncompressed. Padding the value makes all savings measurable.
_PADDING = bytes(32)
# Approximate minimum size of the code table that zstandard needs to entropy-code characters.
_CODE_TABLE_BYTES = 14
# Keys are assumed to use an alphabet at least as large as hexadecimal.
_MIN_ALPHABET = 16
# Character class sizes for estimating the brute-force search space. A leading uppercase letter adds little entropy.
_CHAR_CLASS_SIZES = {"[a-z]": 26, "(?<=.)[A-Z]": 26, "[0-9]": 10, r"[^\w./-]": 8}

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for classifying a string as an incompressible secret."""

    # Minimum entropy of the novel characters: 12 lowercase letters, or 10 mixed-case alphanumeric characters.
    # Any short string looks novel to a compressor, but few short words are keys.
    min_bits: float = 56.0
    # Number of characters on each side used as compression context.
    context: int = 1024
    # Minimum marginal compressed size, as a fraction of a random string's.
    threshold: float = 0.9
    identifiers: Sequence[str] = COMMON_IDENTIFIERS


def _estimate_random_compressed_size(value: str) -> float:
    """Estimate the compressed size in bytes of a random string with the same length and alphabet as ``value``.

    Long random strings still compress, because they use only a few of the 256 byte values.
    """
    bits_per_char = math.log2(max(len(set(value)), _MIN_ALPHABET))
    return min(len(value), _CODE_TABLE_BYTES + len(value) * bits_per_char / 8)


def _estimate_bits_per_char(value: str) -> float:
    return math.log2(
        max(
            1,
            sum(
                size
                for pattern, size in _CHAR_CLASS_SIZES.items()
                if re.search(pattern, value)
            ),
        )
    )


def _find_candidates(text: str) -> Iterator[re.Match]:
    """Yield candidate secrets from the rest of the statement after each sensitive keyword or URL username."""
    end = 0
    while trigger := _SECRET_CONTEXT_PATTERN.search(text, end):
        end = _STATEMENT_PATTERN.match(text, trigger.start()).end()
        value_starts = {
            prefix.end()
            for prefix in _SECRET_PREFIX_PATTERN.finditer(text, trigger.start(), end)
            if prefix.lastgroup
        }
        # Skip the rest of the identifier containing the keyword, since it is not a value.
        identifier = _CANDIDATE_PATTERN.match(text, trigger.start()) or trigger
        for match in _CANDIDATE_PATTERN.finditer(text, identifier.end(), end):
            if match.start() in value_starts or (
                _MIXED_CHARS_PATTERN.search(match[0])
                and not _EMAIL_HOST_PATTERN.match(text, match.start())
            ):
                yield match


class _Scanner:
    """Scans one batch of texts for secrets."""

    def __init__(self, config: NoveltyConfig, whole_matches: bool = False):
        self.novelty = config
        self.reported_group = 0 if whole_matches else 1
        case_styles = (("_", str.lower), ("_", str.upper), ("", str.capitalize))
        dict_content = " ".join(
            sep.join(map(case_fn, config.identifiers)) for sep, case_fn in case_styles
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_content.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        )
        self.overhead = self._block_bytes(b"\n", b"?") - 1

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield (row index, text, sorted spans) for each text with secrets, after a single-pass Arrow prefilter."""
        prefilter = "|".join(
            [
                _SECRET_CONTEXT_PREFILTER,
                *(pattern for _, pattern, _ in _SECRET_PATTERNS),
            ]
        )
        is_candidate = pc.match_substring_regex(texts, prefilter).fill_null(False)
        for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
            text = texts[row].as_py()
            pattern_matches = list(self._shaped(text))
            spans = [
                (kind, *match.span(self.reported_group))
                for kind, match in pattern_matches
            ]
            spans += self._novel(text, {match.span(1) for _, match in pattern_matches})
            if spans:
                yield row, text, sorted(spans, key=lambda span: span[1])

    @staticmethod
    def _shaped(text: str) -> Iterator[tuple[str, re.Match]]:
        for kind, pattern, min_length in _SECRET_PATTERNS:
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    yield kind, match

    def _novel(self, text: str, known_spans: set[tuple[int, int]]) -> Iterator[Span]:
        pem_line_ends = set()
        for pem_match in _PEM_KEY_PATTERN.finditer(text):
            line_spans = [
                line.span(1)
                for line in _PEM_LINE_PATTERN.finditer(text, *pem_match.span(1))
            ]
            if any(self._is_novel(text, *line) for line in line_spans):
                pem_line_ends.update(end for _, end in line_spans)
                yield NOVEL, *pem_match.span(1)
        for match in _find_candidates(text):
            if (
                match.span() not in known_spans
                and match.end() not in pem_line_ends
                and self._is_novel(text, *match.span())
            ):
                yield NOVEL, *match.span()

    def _is_novel(self, text: str, start: int, end: int) -> bool:
        value = text[start:end]
        bits_per_char = _estimate_bits_per_char(value)
        min_bits = self.novelty.min_bits
        if len(value) * bits_per_char < min_bits:
            return False
        marginal_bytes = (
            self._block_bytes(self._context(text, start, end).encode(), value.encode())
            - self.overhead
        )
        return (
            marginal_bytes * bits_per_char >= min_bits
            and marginal_bytes
            >= self.novelty.threshold * _estimate_random_compressed_size(value)
        )

    def _block_bytes(self, context: bytes, value: bytes) -> int:
        """Return the size of the compressed block holding the padded ``value``, written after ``context``.

        A separate block lets the value reference the context without affecting the context's compressed size.
        """
        stream = self.compressor.compressobj(len(context) + len(value) + len(_PADDING))
        for chunk in (context, value + _PADDING):
            block = stream.compress(chunk) + stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return len(block)

    def _context(self, text: str, start: int, end: int) -> str:
        """Return the text around a candidate, removing its other occurrences unless they are declarations.

        Otherwise a reused key would compress against itself and go undetected.
        """
        value = text[start:end]
        before = text[max(0, start - self.novelty.context) : start]
        after = text[end : end + self.novelty.context]
        *parts, last = (before + after).split(value)
        return "".join(part + value * part.endswith(_DEFINERS) for part in parts) + last


def find_secrets(
    docs: DataFrame,
    config: NoveltyConfig = NoveltyConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row: the ``kind``, ``start`` and ``end`` of each secret in the full text.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by kind (assign, access,
    hex, novel); spans of different kinds may overlap. Null or empty text has no spans. Rows are scanned independently,
    so null and duplicate ids are preserved. Other columns are ignored, and empty input produces empty output.

    An assign span covers the assigned value; with ``whole_matches`` it starts at the preceding sensitive keyword.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: spans for row, _, spans in _Scanner(config, whole_matches).scan(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return docs.select("doc_id", scan_batch("text").alias("spans"))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", config: NoveltyConfig = NoveltyConfig()
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row: _mask_spans(text, spans, mask)
            for row, text, spans in _Scanner(config).scan(texts)
        }
        return pa.array(
            [redacted_by_row.get(row) for row in range(len(texts))], pa.string()
        )

    return docs.withColumn("text", coalesce(redact_batch("text"), "text"))
