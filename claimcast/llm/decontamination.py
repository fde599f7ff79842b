"""Detect benchmark contamination in training documents by winnowing, using only Spark built-ins.

Winnowing selects the minimum k-gram hash in each sliding window of words as a fingerprint. Texts
that share a full window select the same fingerprint, so a join on fingerprints has no false
negatives. Each hit is then expanded to its surrounding windows, which are verified by exact match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimcast.llm.columns import (
    ascii_lower,
    bind_once,
    indices,
    null_to_empty,
    row_key,
    isolate_passthrough_columns,
)
from claimcast.llm.staging import join_lookup_table, materialise
from claimcast.operators.frames import union_all

# Non-alphanumeric ASCII characters, listed individually so Java's regex engine uses a single bitset.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def _split_on_separators(text: Column | str) -> Column:
    return array_remove(split(null_to_empty(text), f"[{_SEPARATORS}]+"), "")


def _normalised_words(text: str) -> Column:
    return _split_on_separators(ascii_lower(text))


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every shared window of the given lengths."""

    lengths: tuple[int, ...]

    @property
    def gram_words(self) -> int:
        return min(self.lengths) // 2 + 1

    def fingerprints(self, texts_df: DataFrame) -> DataFrame:
        """Explode ``text`` into a row per selected k-gram: ``hash``, ``position``, ``gram_words``.

        Windows are processed as rows rather than array elements so that Spark can use codegen.
        """
        window_size = min(self.lengths)
        grams_per_window = window_size - self.gram_words + 1

        def hash_gram(offset: int) -> Column:
            positions = (
                col("first") + (offset + idx) for idx in range(self.gram_words)
            )
            return xxhash64(*(get("words", pos) for pos in positions))

        gram_hashes = {
            f"gram_{offset}": hash_gram(offset) for offset in range(grams_per_window)
        }
        min_hash = least(*gram_hashes) if grams_per_window > 1 else col("gram_0")
        offset = coalesce(
            *(
                when(col(name) == col("hash"), idx)
                for idx, name in enumerate(gram_hashes)
            )
        )
        # The fingerprint changes only if the k-gram entering or leaving the window is the minimum.
        is_new = (
            (col("first") == 0)
            | (offset == grams_per_window - 1)
            | (hash_gram(-1) <= col("hash"))
        )
        return (
            texts_df.withColumn(
                "words",
                transform(_normalised_words("text"), lambda word: xxhash64(word)),
            )
            .withColumn("first", explode(indices(size("words") - window_size + 1)))
            .select("*", stack(lit(1), *gram_hashes.values()).alias(*gram_hashes))
            .withColumn("hash", min_hash)
            .filter(is_new)
            .withColumn("position", col("first") + offset)
            .withColumn("gram_words", lit(self.gram_words))
            .drop("words", "first", *gram_hashes)
        )

    def windows_around(self, words: Column, hits: Column) -> Column:
        """Return every window of this scheme's lengths that contains a matched k-gram."""
        hit_positions = F.filter(
            hits, lambda hit: hit["gram_words"] == self.gram_words
        )["position"]

        def build_windows(length: int) -> Column:
            max_offset = length - self.gram_words
            starts = flatten(
                transform(hit_positions, lambda pos: sequence(pos - max_offset, pos))
            )
            valid_starts = F.filter(
                starts, lambda start: start.between(0, size(words) - length)
            )
            return transform(
                array_distinct(valid_starts),
                lambda pos: _window_struct(words, pos, length),
            )

        return concat(*map(build_windows, self.lengths))


def _window_struct(words: Column, start: Column, length: Column | int) -> Column:
    phrase = array_join(F.slice(words, start + 1, length), " ")
    return struct(
        start.alias("start"), lit(length).alias("length"), phrase.alias("phrase")
    )


def _build_winnowing_schemes(lengths: Sequence[int]) -> list[Winnowing]:
    """Build one scheme per power-of-two length bucket, so short items do not slow down the rest."""
    return [
        Winnowing(tuple(bucket))
        for _, bucket in groupby(sorted(lengths), int.bit_length)
    ]


def _benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct window's ``phrase``, ``length`` and the ``item_ids`` that contain it."""

    def build_windows(words: Column) -> Column:
        length = greatest(least(size(words), lit(window_size)), lit(1))
        starts = indices(size(words) - length + 1)
        return transform(starts, lambda start: _window_struct(words, start, length))

    return (
        benchmark_df.select(
            "item_id", inline(bind_once(_normalised_words("text"), build_windows))
        )
        .groupBy("phrase", "length")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _fingerprint_hits(
    docs_df: DataFrame, windows_df: DataFrame, schemes: list[Winnowing]
) -> DataFrame:
    """Collect the ``hits`` for each ``row`` that shares fingerprints with the benchmark."""
    phrases_df = windows_df.withColumnRenamed("phrase", "text")
    benchmark_hashes_df = union_all(
        scheme.fingerprints(phrases_df.filter(col("length").isin(*scheme.lengths)))
        for scheme in schemes
    )
    doc_hashes_df = union_all(scheme.fingerprints(docs_df) for scheme in schemes)
    return (
        join_lookup_table(
            doc_hashes_df,
            benchmark_hashes_df.select("hash", lit(True).alias("wanted")).distinct(),
            "hash",
        )
        .filter("wanted")
        .groupBy("row")
        .agg(collect_set(struct("position", "gram_words")).alias("hits"))
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous half-open [start, stop) spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def find_benchmark_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = 10
) -> DataFrame:
    """Flag document words in any sequence of ``window_size`` words shared with a benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text``; items shorter than the window must match in full.
    Text is tokenised on ASCII punctuation and whitespace, and ASCII letters are lowercased. Appends
    ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word positions), the sorted distinct
    ``item_ids`` and ``contaminated``.

    Null and empty texts have no words and never match. Items with a null id still match but are
    omitted from ``item_ids``. Each document row is evaluated on its own text, regardless of its id.
    """
    docs_df, restore = isolate_passthrough_columns(docs_df, "doc_id", "text")
    docs_df = docs_df.withColumn("row", row_key())
    windows_df = materialise(_benchmark_windows(benchmark_df, window_size))
    lengths = [row.length for row in windows_df.select("length").distinct().collect()]
    schemes = _build_winnowing_schemes(lengths or [window_size])

    def expand_hits(words: Column) -> Column:
        return concat(
            *(scheme.windows_around(words, col("hits")) for scheme in schemes)
        )

    # Spark splits skewed join keys across tasks only if no later step needs the join's partitioning.
    hits_df = materialise(_fingerprint_hits(docs_df, windows_df, schemes))
    candidate_docs_df = materialise(docs_df.select("row", "text").join(hits_df, "row"))
    candidate_windows_df = candidate_docs_df.select(
        "row", inline(bind_once(_normalised_words("text"), expand_hits))
    )

    def collect_sorted_union(arrays: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    positions = sequence("start", col("start") + col("length") - 1)
    overlaps_df = materialise(
        join_lookup_table(candidate_windows_df, windows_df.drop("length"), "phrase")
        .filter(col("item_ids").isNotNull())
        .groupBy("row")
        .agg(
            collect_sorted_union(positions).alias("hit_words"),
            collect_sorted_union("item_ids").alias("item_ids"),
        )
    )
    hit_words = coalesce("hit_words", array())
    result_df = docs_df.withColumn(
        "n_words", size(_split_on_separators("text")).cast("long")
    )
    result_df = result_df.join(overlaps_df, "row", "left").withColumns(
        {
            "n_hit": size(hit_words).cast("long"),
            "hit_spans": _positions_to_spans(hit_words),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("hit_words").isNotNull(),
        }
    )
    return restore(
        result_df, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )
