"""Order MinHash fingerprints, with built-in functions only.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer of a text
is numbered by its occurrence, so that repeats count. A component of the fingerprint takes the few
k-mers that come first in a random order, and hashes them in the order of the text. Moving passages
therefore changes the fingerprint, which plain MinHash would not notice.

The random orders are rotations of one hash: the numbered k-mers lie on a ring, and each component
starts reading at its own point. One sort then serves all components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    expr,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from claimcast.llm.columns import (
    bind_once,
    count_below,
    null_to_empty,
    isolate_passthrough_columns,
)

# Patterns for the symbols that k-mers are made of. Long words are taken in parts, so that a text
# without spaces still has many symbols.
WORD_PATTERN = r"\S{1,16}"
CHARACTER_PATTERN = r"(?s)."

_HEX_DIGITS = 8

# Longs sort much faster than structs, so a hash and a position share one: the position takes these
# low bits, which hold any array index.
_POSITION_MASK = 2**31 - 1


def _extract_hash(entry: Column) -> Column:
    return entry.bitwiseAND(~_POSITION_MASK)


def _extract_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def _sort_positions_by_hash(kmers: Column) -> Column:
    """The positions of all k-mers, sorted by a hash of the k-mer and its occurrence number."""

    def ranked(grouped: Column) -> Column:
        def rank(entry: Column, at: Column) -> Column:
            kmer = _extract_hash(entry)
            is_repeat = get(grouped, at - 1) >= kmer
            occurrence = when(is_repeat, at - count_below(grouped, kmer)).otherwise(0)
            return _extract_hash(xxhash64(kmer, occurrence)).bitwiseOR(
                _extract_position(entry)
            )

        return transform(grouped, rank)

    entries = transform(kmers, lambda kmer, at: _extract_hash(kmer).bitwiseOR(at))
    return sort_array(bind_once(sort_array(entries), ranked))


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``n_components`` hashes, each of ``tuple_size`` k-mers of ``k`` symbols."""

    k: int = 2
    tuple_size: int = 2
    n_components: int = 64
    symbols: str = WORD_PATTERN

    def fingerprint(self, text: Column | str) -> Column:
        """A hexadecimal string of fixed length.

        A text with fewer than ``k`` symbols is one k-mer, so null, empty and (for words) blank
        texts share one fingerprint.
        """

        def kmers(symbols: Column) -> Column:
            starts = sequence(lit(1), greatest(size(symbols) - self.k + 1, lit(1)))
            return transform(
                starts, lambda start: xxhash64(F.slice(symbols, start, self.k))
            )

        def signature(kmers: Column) -> Column:
            return bind_once(
                _sort_positions_by_hash(kmers),
                lambda ring: array_join(self._components(kmers, ring), ""),
            )

        symbols = regexp_extract_all(null_to_empty(text), lit(self.symbols), 0)
        return bind_once(bind_once(symbols, kmers), signature)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """The share of equal components: 1 for equal texts, and falling as edits accumulate."""
        starts = sequence(
            lit(1), lit(self.n_components * _HEX_DIGITS), lit(_HEX_DIGITS)
        )
        equal = F.filter(
            starts,
            lambda at: substring(left, at, _HEX_DIGITS)
            == substring(right, at, _HEX_DIGITS),
        )
        return size(equal) / self.n_components

    def add_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Append the ``fingerprint`` of each row's text."""
        docs, restore = isolate_passthrough_columns(docs, "text")
        return restore(
            docs.withColumn("fingerprint", self.fingerprint("text")), "fingerprint"
        )

    def _components(self, kmers: Column, ring: Column) -> Column:
        def component(first: Column) -> Column:
            places = sequence(first, first + self.tuple_size - 1)
            positions = transform(
                places, lambda place: _extract_position(ring[place % size(ring)])
            )
            hashed = xxhash64(transform(sort_array(positions), lambda at: kmers[at]))
            return lpad(F.hex(hashed.bitwiseAND(16**_HEX_DIGITS - 1)), _HEX_DIGITS, "0")

        points = (
            at * 2**64 // self.n_components - 2**63 for at in range(self.n_components)
        )
        points = expr(f"array({', '.join(f'{point}L' for point in points)})")
        return transform(
            transform(points, lambda point: count_below(ring, point)), component
        )
