"""Toxicity grading with cumulative-link ordinal regression on words and their character n-grams.

The model is fitted on a bounded sample of labelled documents, in which near duplicates count as one example.
Spark selects and counts the features associated with toxic labels, however rare; only those counts are
collected, and regularisation decides which get a non-zero weight. Scoring is a projection in the JVM over
full texts. Weights are non-negative, so padding a text with harmless content does not hide abuse.
"""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    decode,
    encode,
    exp,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hirehouse.functions.columns import named
from hirehouse.llm.batches import as_lists, as_struct, map_chunks, lengths_to_offsets
from hirehouse.llm.columns import let, unused_column_name, text_or_empty
from hirehouse.llm.jaccard_join import SHUFFLE_CLEANUP_CONF, find_near_duplicate_groups
from hirehouse.llm.ordinal import SparseExamples, fit_ordinal
from hirehouse.operators.frames import broadcast_if_small
from hirehouse.session import session_settings, write_through

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

MAX_EXAMPLES = 50_000
MAX_GRADE = 100

# Length of the character n-grams, which let variants of a word share features.
NGRAM_LENGTH = 5

# Approximate number of words per chunk when counting features.
CHUNK_WORDS = 2**17

# A feature must be this many times more frequent in toxic examples. This excludes features that only
# indicate a language or topic, whose weights would accumulate in long texts.
MIN_LIFT = 4

# When deriving grades from binary labels, a word is abusive if one of its features has at least this share of
# toxic examples and passes a likelihood-ratio test at p = 0.001.
ABUSIVE_SHARE = 0.9
MIN_CHI_SQUARED = 10.83

# Abusive word counts at which a flagged text goes from mild to moderate, and from moderate to severe.
ABUSE_THRESHOLDS = (4, 10)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per word or ``#``-prefixed n-gram, and ascending thresholds between grades."""

    weights: Mapping[str, float]
    thresholds: Sequence[float]

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the ``toxic``, ``toxic_probability``, ``expected_severity`` and ``severity_grade`` columns.

        Toxic means a grade above 0, and ``severity_grade`` is the median of the predicted distribution. A null or
        empty text scores like any text with no weighted features. Rows are scored independently, so duplicates get
        the same score and empty input gives empty output. Existing columns with these four names are replaced.
        """
        get_weight = _build_feature_lookup(self.weights)
        score = aggregate(
            _log_term_frequencies(
                _match_features(_tokenize(text_or_empty(text_column)), self.weights)
            ),
            lit(0.0),
            lambda acc, term: acc + get_weight(term["feature"]) * term["value"],
        )
        probs_column = unused_column_name(docs, "_beyond")
        thresholds = lit(list(self.thresholds))
        tail_probs = let(
            score,
            lambda value: transform(
                thresholds, lambda cutoff: 1 / (1 + exp(cutoff - value))
            ),
        )
        output_columns = {
            "toxic": col(probs_column)[0] > 0.5,
            "toxic_probability": col(probs_column)[0],
            "expected_severity": aggregate(
                probs_column, lit(0.0), lambda acc, prob: acc + prob
            ),
            "severity_grade": size(F.filter(probs_column, lambda prob: prob > 0.5)),
        }
        return (
            docs.withColumn(probs_column, tail_probs)
            .withColumns(output_columns)
            .drop(probs_column)
        )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    abuse_thresholds: Sequence[int] = (),
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a severity model on ``labels``, which assign some ids a grade from 0 (clean) to ``MAX_GRADE``.

    For binary labels, pass ``abuse_thresholds``: a flagged text then gets grade 1, plus one for each
    threshold that its abusive word count reaches.

    At most ``max_examples`` full texts are sampled by a hash of the id. The number of features is unbounded.
    Labels with a null id, or a grade that is null or out of range, are ignored. Identical texts are
    deduplicated, keeping the highest grade. Near duplicates with the same grade are averaged into one
    example. With no training examples, the model scores everything as clean.
    """
    texts = docs.select(
        named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    grades = labels.select(
        named(id_column).alias("id"), named(label_column).try_cast("int").alias("grade")
    )
    sample = _with_examples(_sample_labelled_texts(texts, grades, max_examples))
    vocabulary = write_through(_select_features(sample))
    local_vocab = vocabulary.toArrow().sort_by("key")
    features = local_vocab["feature"].to_pylist()

    abusive_features = (
        local_vocab["feature"].filter(local_vocab["is_abusive"]).to_pylist()
    )
    targets = (
        _assign_grades(sample, abusive_features, abuse_thresholds)
        .toArrow()
        .sort_by("example")
    )
    matrix = (
        _build_feature_matrix(sample, vocabulary)
        .toArrow()
        .sort_by([("example", "ascending"), ("key", "ascending")])
    )
    rows = np.searchsorted(targets["example"].to_numpy(), matrix["example"].to_numpy())
    columns = np.searchsorted(local_vocab["key"].to_numpy(), matrix["key"].to_numpy())

    examples = SparseExamples(
        rows, columns, matrix["value"].to_numpy(), targets["grade"].to_numpy()
    )
    weights, thresholds = fit_ordinal(
        examples, len(features), examples.grades.max(initial=1)
    )
    weight_map = {
        feature: weight
        for feature, weight in zip(features, weights.tolist(), strict=True)
        if weight > 0
    }
    return SeverityModel(weight_map, thresholds.tolist())


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def _extract_word_features(word: str) -> list[str]:
    """Return the word and its space-padded n-grams, or only the word if it has fewer than two n-grams."""
    padded = f" {word} "
    num_ngrams = len(padded) - NGRAM_LENGTH + 1
    return (
        [word] + ["#" + padded[i : i + NGRAM_LENGTH] for i in range(num_ngrams)]
        if num_ngrams > 1
        else [word]
    )


def _count_features(tokens: pa.Array) -> pa.Array:
    words = tokens.flatten().dictionary_encode()
    word_features = pa.array(
        list(map(_extract_word_features, words.dictionary.to_pylist())),
        pa.list_(pa.string()),
    )
    features = word_features.flatten().dictionary_encode()
    token_features = as_lists(features.indices, word_features.offsets.to_numpy()).take(
        words.indices
    )
    rows = (
        np.arange(len(tokens))
        .repeat(tokens.value_lengths())
        .repeat(token_features.value_lengths())
    )
    packed_indices, counts = np.unique(
        rows * 2**32 + token_features.flatten().to_numpy(), return_counts=True
    )
    rows, columns = np.divmod(packed_indices, 2**32)
    feature_values = as_struct(
        feature=features.dictionary.take(columns), value=1 + np.log(counts)
    )
    return as_lists(
        feature_values, lengths_to_offsets(np.bincount(rows, minlength=len(tokens)))
    )


def _with_features(sample: DataFrame) -> DataFrame:
    """Explode each text into one row per distinct ``feature``, with its ``value``."""
    schema = "array<struct<feature: string, value: double>>"
    features = map_chunks(
        _tokenize(col("text")),
        _count_features,
        schema,
        pc.list_value_length,
        CHUNK_WORDS,
    )
    return sample.withColumn("found", features).select(
        "example", "grade", "copies", inline("found")
    )


def _match_features(tokens: Column, features: Mapping[str, float]) -> Column:
    """Return every occurrence of ``features`` among the tokens and their n-grams.

    UTF-32 uses four bytes per character, so an n-gram can be sliced and hashed without scanning the text.
    """
    get_value = _build_feature_lookup(features)
    hashes = [
        zlib.crc32(feature[1:].encode("utf-32-be"))
        for feature in features
        if feature.startswith("#")
    ]

    def extract_ngrams(data: Column) -> Column:
        def ngram_at(i: Column) -> Column:
            return data.substr(i, lit(4 * NGRAM_LENGTH))

        starts = F.filter(
            sequence(lit(1), length(data), lit(4)),
            lambda i: crc32(ngram_at(i)).isin(hashes),
        )
        return transform(
            starts, lambda i: concat(lit("#"), decode(ngram_at(i), "UTF-32"))
        )

    def get_candidates(words: Column) -> Column:
        padded = concat(lit(" "), concat_ws(" ", words), lit(" "))
        return concat(words, let(encode(padded, "UTF-32"), extract_ngrams))

    return F.filter(
        let(tokens, get_candidates), lambda feature: get_value(feature).isNotNull()
    )


def _build_feature_lookup(values: Mapping[str, float]) -> Callable[[Column], Column]:
    """Build a lookup from feature to value, or null. Entries are hash-bucketed because Spark scans maps linearly."""
    buckets = [{} for _ in range(2 * len(values) + 1)]
    for feature, value in values.items():
        buckets[zlib.crc32(feature.encode()) % len(buckets)][feature] = value
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    return lambda feature: get(hash_table, (crc32(feature) % len(buckets)).cast("int"))[
        feature
    ]


def _log_term_frequencies(features: Column) -> Column:
    """Return each distinct ``feature`` in an array with its term frequency, ``1 + log(count)``, as ``value``."""

    def encode_runs(terms: Column) -> Column:
        def encode_run(ends: Column, end: Column, i: Column) -> Column:
            count = end - coalesce(get(ends, i - 1), lit(-1))
            return struct(
                get(terms, end).alias("feature"), (1 + log(count)).alias("value")
            )

        run_ends = transform(
            terms, lambda feature, i: when(~feature.eqNullSafe(get(terms, i + 1)), i)
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    return let(sort_array(features), encode_runs)


def _sample_labelled_texts(
    texts: DataFrame, grades: DataFrame, max_size: int
) -> DataFrame:
    """Sample up to ``max_size`` distinct labelled texts, each with its ``grade`` and a sort ``key``."""
    max_grade = F.max("grade").alias("grade")
    valid_labels = grades.filter(isnotnull("id") & col("grade").between(0, MAX_GRADE))
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(max_grade)
        .orderBy(xxhash64("id"), "id")
        .limit(max_size)
    )
    distinct_texts = (
        texts.join(broadcast(sampled_labels), "id").groupBy("text").agg(max_grade)
    )
    with session_settings(texts.sparkSession, SHUFFLE_CLEANUP_CONF):
        sample = write_through(distinct_texts.withColumn("key", xxhash64("text")))
    # Several texts may share an id, so the limit is applied to the texts as well.
    if sample.count() <= max_size:
        return sample
    return sample.join(
        broadcast(sample.select("key").orderBy("key").limit(max_size)),
        "key",
        "left_semi",
    )


def _with_examples(sample: DataFrame) -> DataFrame:
    """Group near duplicates with the same grade, adding the group's id as ``example`` and its size as ``copies``."""
    groups = find_near_duplicate_groups(sample, id_column="key").join(
        sample.select("key", "grade"), "key"
    )
    members = groups.groupBy("component_id", "grade").agg(
        collect_list("key").alias("keys")
    )
    members = members.selectExpr(
        "array_min(keys) AS example", "size(keys) AS copies", "keys"
    )
    members = write_through(
        members.select("example", "copies", explode("keys").alias("key"))
    )
    return sample.join(broadcast(members), "key").drop("key")


def _weighted_sum(value: Column) -> Column:
    """Sum ``value`` weighted by ``1 / copies``, rounding so that the result does not depend on row order."""
    return F.round(coalesce(F.sum(value.cast("double") / col("copies")), lit(0.0)), 7)


def _select_features(sample: DataFrame) -> DataFrame:
    """Select each ``feature`` overrepresented in toxic examples, with a hash ``key`` and an ``is_abusive`` flag."""
    class_counts = _weighted_sum(col("grade") > 0).alias("toxic"), _weighted_sum(
        col("grade") == 0
    ).alias("clean")
    total_toxic, total_clean = map(lit, sample.agg(*class_counts).first())
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / sum(counts))).otherwise(0.0)
            for count in counts
        )

    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
    is_abusive = (toxic / (toxic + clean) >= ABUSIVE_SHARE) & (
        g_statistic >= MIN_CHI_SQUARED
    )
    return (
        _with_features(sample)
        .groupBy("feature")
        .agg(*class_counts)
        .filter(toxic * total_clean > MIN_LIFT * clean * total_toxic)
        .select(
            "feature", xxhash64("feature").alias("key"), is_abusive.alias("is_abusive")
        )
    )


def _assign_grades(
    sample: DataFrame, abusive_features: Sequence[str], abuse_thresholds: Sequence[int]
) -> DataFrame:
    """Return each ``example`` with its ``grade``, derived from its abusive word count if thresholds are given."""
    if not abuse_thresholds:
        return sample.select("example", "grade").distinct()
    lexicon = dict.fromkeys(abusive_features, 1.0)
    is_flagged = col("grade") > 0
    abusive_words = F.filter(
        _tokenize(col("text")),
        lambda word: size(_match_features(array(word), lexicon)) > 0,
    )
    counts = sample.groupBy("example", "grade").agg(
        avg(when(is_flagged, size(abusive_words))).alias("abuse")
    )
    thresholds_met = sum(
        (col("abuse") >= threshold).cast("int") for threshold in abuse_thresholds
    )
    return counts.select(
        "example", when(is_flagged, 1 + thresholds_met).otherwise(0).alias("grade")
    )


def _build_feature_matrix(sample: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build the sparse feature matrix: the average ``value`` per ``example`` and feature ``key``."""
    return (
        _with_features(sample)
        .join(broadcast_if_small(vocabulary.select("feature", "key")), "feature")
        .groupBy("example", "key")
        .agg(_weighted_sum(col("value")).alias("value"))
    )
