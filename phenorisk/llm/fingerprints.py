"""SimHash fingerprints of documents, and the search for those a few bits apart. Only built-in functions are used.

The hash of every term votes on each of 64 bits, for it if the hash has the bit and against it if not (Charikar, 2002).
Two fingerprints then agree in the more bits, the smaller the angle between their texts' term weights is. Weights come
from the text alone, so a fingerprint can be stored and compared with those of any later crawl.

The search is that of Manku et al. (2007). The bits are cut into blocks, of which near fingerprints can differ in no
more than the radius. Each table permutes another choice of all but that many blocks to the front, and only
fingerprints with the same front in some table are compared.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from phenorisk.functions.binding import let
from phenorisk.llm.text import split_words
from phenorisk.operators.skew import auto_salted_join, tiled_join
from phenorisk.sources.scratch import checkpoint

FINGERPRINT_BITS = 64

# Eight bits are tallied at once in the bytes of a long, so ballots are counted in boxes that cannot overflow a byte.
_BYTE_ONES = 0x0101010101010101
_HASHES_PER_CHUNK = 127

# What it costs to shuffle an entry of a table, in comparisons, and what a bit of a real fingerprint tells, in bits.
_SENDING_COST, _BIT_ENTROPY = 100, 0.8
# Comparisons are cheap, so a front is cut into tiles only if more fingerprints than this share it.
_TILE_ROWS = 1024


def damped(count: Column) -> Column:
    """A term's weight: 1, and one more each time its count doubles. Else the commonest words would decide all bits."""
    return length(F.bin(count))


def simhash(text: Column | str, weight: Callable[[Column], Column] = damped) -> Column:
    """The fingerprint of a whole text, as a long. ``weight`` gives a term a small whole number from its count.

    Terms are the words in lower case, hashed by XXH64. A bit with a tied vote is 0, so a text that is null or has no
    words has fingerprint 0. All work stays within the row, and takes time n log n in its words.
    """
    hashes = sort_array(
        transform(split_words(lower(text)), lambda word: xxhash64(word))
    )
    votes = let(
        let(hashes, lambda in_order: _repeat_hashes_by_weight(in_order, weight)),
        _sum_bit_votes,
    )
    won = transform(reverse(votes), lambda vote: (vote > 0).cast("long"))
    return aggregate(
        won, lit(0).cast("long"), lambda bits, bit: shiftleft(bits, 1).bitwiseOR(bit)
    )


def _repeat_hashes_by_weight(
    hashes: Column, weight: Callable[[Column], Column]
) -> Column:
    """Each of the distinct sorted ``hashes`` as many times as its weight."""
    places = sequence(lit(0), size(hashes))
    run_ends = F.filter(
        places, lambda place: ~get(hashes, place).eqNullSafe(get(hashes, place + 1))
    )

    def repeated(ends: Column) -> Column:
        def of_run(end: Column, run: Column) -> Column:
            return array_repeat(
                hashes[end],
                weight(end - coalesce(get(ends, run - 1), lit(-1))).cast("int"),
            )

        return flatten(transform(ends, of_run))

    return let(run_ends, repeated)


def _sum_bit_votes(ballots: Column) -> Column:
    """For each bit from the lowest, the ballots that have it less those that do not."""
    zero = lit(0).cast("long")

    def count_box(votes: Column, box: Column) -> Column:
        def tally(shift: int) -> Column:
            return aggregate(
                box,
                zero,
                lambda ayes, one: ayes + shiftright(one, shift).bitwiseAND(_BYTE_ONES),
            )

        def added(tallies: Column) -> Column:
            def ayes(bit: Column) -> Column:
                return call_function(
                    "shiftright", tallies[bit % 8], bit - bit % 8
                ).bitwiseAND(0xFF)

            return transform(votes, lambda vote, bit: vote + 2 * ayes(bit) - size(box))

        return let(array(*map(tally, range(8))), added)

    def count_from(votes: Column, first: Column) -> Column:
        return let(
            F.slice(ballots, first + 1, _HASHES_PER_CHUNK),
            lambda box: count_box(votes, box),
        )

    firsts = sequence(lit(0), size(ballots), lit(_HASHES_PER_CHUNK))
    return aggregate(firsts, array_repeat(zero, FINGERPRINT_BITS), count_from)


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, and about a half for unrelated ones."""
    return 1 - bit_count(one.bitwiseXOR(other)) / FINGERPRINT_BITS


def as_hex(fingerprint: Column | str) -> Column:
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def choose_block_count(distinct: int, radius: int) -> int:
    """More blocks need more tables, but give each a longer front, which fewer fingerprints share by chance."""

    def cost(blocks: int) -> float:
        front_bits = FINGERPRINT_BITS * (blocks - radius) / blocks
        return math.comb(blocks, radius) * (
            _SENDING_COST + distinct / 2 ** (_BIT_ENTROPY * front_bits)
        )

    return min(range(radius + 1, FINGERPRINT_BITS + 1), key=cost)


def _permuted_prefixes(bits: Column, block_count: int, radius: int) -> Column:
    """For each table, the blocks that it permutes to the front, joined into one number."""

    def append(front: Column, block: tuple[int, int]) -> Column:
        start, end = block
        own_bits = shiftrightunsigned(
            shiftleft(bits, start), FINGERPRINT_BITS - end + start
        )
        return shiftleft(front, end - start).bitwiseOR(own_bits)

    blocks = pairwise(
        FINGERPRINT_BITS * number // block_count for number in range(block_count + 1)
    )
    choices = combinations(blocks, block_count - radius)
    return array(*(reduce(append, chosen, lit(0).cast("long")) for chosen in choices))


def join_within_radius(
    asking: DataFrame,
    stored: DataFrame,
    radius: int = 3,
    block_count: int | None = None,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Every row of ``asking``, once with each row of ``stored`` whose ``fingerprint`` is at most ``radius`` bits away.

    The stored row comes as the struct ``near``, with its ``distance``. Null fingerprints match nothing. Both tables are
    read several times, and should hold each fingerprint once. Only ``radius`` affects the result.
    """
    block_count = block_count or choose_block_count(stored.count(), radius)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        fronts = posexplode(
            _permuted_prefixes(col("fingerprint"), block_count, radius)
        ).alias("table", "front")
        return rows.dropna(subset="fingerprint").select(struct("*").alias(name), fronts)

    met = tiled_join(
        tables(asking, "own"), tables(stored, "near"), ["table", "front"], tile_rows
    )
    differing = col("own.fingerprint").bitwiseXOR(col("near.fingerprint"))
    # A pair may meet in several tables, and counts in the first.
    first_table = (
        array_position(_permuted_prefixes(differing, block_count, radius), 0) - 1
    )
    near = met.filter((bit_count(differing) <= radius) & (first_table == col("table")))
    return near.select("own.*", "near", bit_count(differing).alias("distance"))


def with_neighbours(marked: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near`` and ``first_near_id`` to a stored or checkpointed table of ``doc_id`` and ``fingerprint``."""
    # Equal fingerprints are searched once, so that copies are counted and never paired.
    distinct = marked.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("doc_id")
    )
    distinct = checkpoint(distinct)
    found = (
        join_within_radius(distinct.select("fingerprint"), distinct, radius)
        .groupBy("fingerprint")
        .agg(
            (F.sum("near.rows") - 1).alias("n_near"),
            F.min("near.doc_id").alias("first_near_id"),
        )
    )
    rows = marked.drop("n_near", "first_near_id").select(
        "fingerprint", struct("*").alias("row")
    )
    return auto_salted_join(rows, found, "fingerprint", "row").select(
        "row.*", "n_near", "first_near_id"
    )


def fingerprint_documents(docs: DataFrame, radius: int = 3) -> DataFrame:
    """For every row: ``doc_id``, its :func:`simhash` as ``fingerprint``, ``n_near`` and ``first_near_id``.

    Those are the number of other rows whose fingerprint is at most ``radius`` bits away, and the smallest id among
    them and the row itself. Texts of any length are read whole. Null and empty ones have fingerprint 0 and are near
    each other. Repeated rows and those without an id all count and are all returned. Other columns are ignored, and
    no rows give no rows.
    """
    return with_neighbours(
        checkpoint(docs.select("doc_id", simhash("text").alias("fingerprint"))), radius
    )
