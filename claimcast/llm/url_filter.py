"""Allow or block pages by URL.

Explicit rules take precedence. All other URLs are classified by a multinomial naive Bayes model
over the words in the host and path. Hostnames concatenate words (``bestcasinobonus``), so they are
first segmented into the most likely words under a unigram model of the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    explode_outer,
    left,
    length,
    lit,
    log1p,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from claimcast.llm.columns import (
    ascii_lower,
    text_digest,
    null_to_empty,
    isolate_passthrough_columns,
)
from claimcast.llm.staging import join_lookup_table, materialise
from claimcast.sources.tables import create_small_dataframe

# Words typical of adult, gambling, pharmacy-spam, advertising and piracy sites.
SUSPECT_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "gambling", "jackpot", "poker"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam"),
    *("keygen", "warez"),
)

MAX_WORD_LETTERS = 24

# Minimum relative frequency assigned to words that the segmenter must recognise.
_RARE_WORD_SHARE = 1e-5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule. Block rules win ties."""
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _letter_runs(text_col: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(text_col), lit(r"\p{L}+"), 0)


def count_words(df: DataFrame, text_col: Column | str) -> DataFrame:
    """Count the occurrences (``n``) of each ``word`` in a text column, ignoring markup tags."""
    plain_text = regexp_replace(text_col, "<[^<>]*>", " ")
    words = df.select(explode(_letter_runs(plain_text)).alias("word"))
    return words.groupBy("word").agg(count("*").alias("n"))


def viterbi_split(text: str, counts: Mapping[str, float], n_words: float) -> list[str]:
    """Return the most likely word segmentation, given word counts from a corpus of ``n_words``.

    An out-of-vocabulary word gets the probability of a word seen once, multiplied by the
    probability of drawing its letters uniformly at random.
    """
    word_cost = math.log(n_words + 2)
    letter_cost = math.log(26)

    def cost(word: str) -> float:
        return word_cost + (
            -math.log(counts[word]) if word in counts else letter_cost * len(word)
        )

    best = [(0.0, 0)]
    for stop in range(1, len(text) + 1):
        starts = range(max(stop - MAX_WORD_LETTERS, 0), stop)
        best.append(
            min((best[start][0] + cost(text[start:stop]), start) for start in starts)
        )
    words, stop = [], len(text)
    while stop:
        words.append(text[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def segment_hosts(
    hosts: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct ``host`` that contains letters into ``host_words``.

    Counts for each host's substrings are looked up with a join, so the dictionary can be any size.
    ``known_words`` are included in the dictionary even if they do not occur in the corpus.
    """
    n_words = word_counts.agg(F.sum("n")).first()[0] or 0
    min_count = max(round(n_words * _RARE_WORD_SHARE), 1)
    known_rows = [(word, min_count) for word in known_words]
    known_counts = create_small_dataframe(
        hosts.sparkSession, known_rows, "word string, n long"
    )

    # Key substrings by a digest instead of the full host to keep the cost linear in host length.
    hosts = materialise(
        hosts.select("host").distinct().withColumn("site", text_digest("host"))
    )
    suffix_pattern = lit(rf"(?=(\p{{L}}{{1,{MAX_WORD_LETTERS}}}))")
    suffixes = regexp_extract_all(ascii_lower("host"), suffix_pattern, 1)
    substrings = (
        hosts.select("site", explode(array_distinct(suffixes)).alias("rest"))
        .withColumn("letters", explode(sequence(lit(1), length("rest"))))
        .select("site", left("rest", "letters").alias("word"))
    )
    matched_counts = word_counts.unionByName(known_counts).join(
        substrings.select("word").distinct(), "word"
    )
    dictionary = matched_counts.groupBy("word").agg(F.max("n").alias("n"))
    entry = when(col("n").isNotNull(), struct("word", "n"))
    lattices = (
        join_lookup_table(substrings, dictionary, "word")
        .groupBy("site")
        .agg(map_from_entries(collect_set(entry)).alias("counts"))
        .join(hosts, "site")
        .select("host", _letter_runs("host").alias("runs"), "counts")
    )

    def segment_runs(runs: list[str], counts: dict[str, int]) -> list[str]:
        return [word for run in runs for word in viterbi_split(run, counts, n_words)]

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                segment_runs(row["runs"], dict(row["counts"]))
                for row in batch.to_pylist()
            ]
            host_words = pa.array(words, pa.list_(pa.string()))
            yield pa.record_batch({"host": batch["host"], "host_words": host_words})

    return lattices.mapInArrow(segment_batches, "host string, host_words array<string>")


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial naive Bayes model: prior log odds and one log-likelihood ratio per token."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> NaiveBayes:
        """Fit on all rows, using ``tokens`` as features and the boolean ``blocked`` as the label.

        Smoothing adds one pseudocount per token, split between the classes in proportion to their
        sizes. Add-one smoothing would make every rare token evidence for the minority class.
        """
        class_sizes = (
            examples.groupBy("blocked").agg(count("*"), F.sum(size("tokens"))).collect()
        )
        n_rows = {True: 0.5, False: 0.5}
        n_tokens = {True: 0.5, False: 0.5}
        for blocked, row_count, token_count in class_sizes:
            n_rows[blocked] += row_count
            n_tokens[blocked] += token_count

        def log_likelihood(blocked: bool) -> Column:
            pseudocount = n_tokens[blocked] / sum(n_tokens.values())
            return log1p(count_if(col("blocked") == blocked) / pseudocount)

        occurrences = examples.select("blocked", explode("tokens").alias("token"))
        weight = (log_likelihood(True) - log_likelihood(False)).alias("weight")
        return cls(
            math.log(n_rows[True] / n_rows[False]),
            occurrences.groupBy("token").agg(weight),
        )

    def score(self, url_tokens: DataFrame) -> DataFrame:
        """Compute ``block_odds`` (natural log) from ``tokens``. Expects one row per ``address``."""
        occurrences = url_tokens.select(
            "address", explode_outer("tokens").alias("token")
        )
        log_odds = self.prior + coalesce(F.sum("weight"), lit(0.0))
        weighted = join_lookup_table(occurrences, self.weights, "token")
        return weighted.groupBy("address").agg(log_odds.alias("block_odds"))


def _parse_urls(
    pages: DataFrame, word_counts: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Append the URL's ``host`` and ``path``, their digest (``address``) and ``host_words``."""
    host, path = (
        regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": ascii_lower(host), "path": path})
    return join_lookup_table(
        pages, segment_hosts(pages, word_counts, known_words), "host"
    ).withColumns(
        {
            "address": text_digest(concat("host", "path")),
            "host_words": coalesce("host_words", array()),
        }
    )


def _tokenise_urls(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each distinct ``address`` and its ``tokens``: host words and /-prefixed path words."""
    path_words = transform(_letter_runs("path"), lambda word: concat(lit("/"), word))
    tokens = concat("host_words", path_words).alias("tokens")
    distinct_urls = parsed.select(
        "address", "path", "host_words", *passthrough_cols
    ).distinct()
    return materialise(distinct_urls.select("address", tokens, *passthrough_cols))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Classify each row's ``url`` and append a ``verdict`` of allow or block.

    Also appends ``host`` (ASCII-lowercased), ``path``, the matched ``rule`` or null, and the
    model's ``host_words`` and ``block_odds``. ``word_counts`` is the output of ``count_words``.

    The model is trained on the distinct rows of ``labelled`` (``url``, boolean ``blocked``) that
    contain no nulls. If it is omitted, all distinct URLs are weakly labelled instead: those with a
    suspect word in the host count as blocked, so the model also learns co-occurring words. Rules
    express policy and are not used for training.

    A null URL, or one without ``://``, has an empty host and path and gets the prior odds. A log
    odds of zero resolves to allow. Identical URLs get identical verdicts, and long URLs are never
    truncated.
    """
    pages, restore_columns = isolate_passthrough_columns(pages, "url")
    word_counts = materialise(word_counts)
    pages = _parse_urls(pages, word_counts, suspect_words)
    url_tokens = _tokenise_urls(pages)
    if labelled is None:
        is_suspect = exists("tokens", lambda token: token.isin(*suspect_words))
        examples = url_tokens.withColumn("blocked", is_suspect)
    else:
        valid_labels = labelled.select("url", "blocked").dropna()
        examples = _tokenise_urls(
            _parse_urls(valid_labels, word_counts, suspect_words), "blocked"
        )
    scores = NaiveBayes.fit(examples).score(url_tokens)

    rule = _longest_matching_rule(rules)
    prediction = when(col("block_odds") > 0, "block").otherwise("allow")
    classified = join_lookup_table(pages, scores, "address").withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], prediction)}
    )
    return restore_columns(
        classified, "host", "path", "rule", "verdict", "host_words", "block_odds"
    )
