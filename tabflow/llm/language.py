"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter is a random vector of +1 and -1. A trigram *binds* its letters: their vectors are rotated
by two, one and zero positions and multiplied. A text *bundles* its trigrams by summing them, and a language's
prototype bundles the trigrams of all its texts. The prediction is the prototype with the highest cosine similarity.

Trigrams are weighted by the square root of their count, so that a repeated word cannot dominate.
Letter vectors are derived from a hash, so any script is supported and the model is just one vector per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, pmod, xxhash64

from tabflow.functions.names import column
from tabflow.llm.arrays import (
    Batches,
    factorize,
    mix64,
    lengths_to_segment_ids,
    text_ranges,
)
from tabflow.llm.frames import (
    prepare_executors,
    sum_arrays,
    temp_column_name,
    sanitize_text,
)
from tabflow.llm.words import fold, letters
from tabflow.runtime.session import repartition_if_needed

UNDETERMINED = "und"
# Limits the number of prototypes, which are collected to the driver and broadcast.
MAX_LANGUAGES = 4096
_LETTER_BITS = 21
# Batch sizes for profiling texts and for building trigram vectors.
_TEXTS, _TRIGRAMS = 128, 256
# A text's size bucket is the bit length of its distinct trigram count, so repeated words do not increase it.
_N_SIZE_BUCKETS = 64


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language, in alphabetical order.

    Calibrated profiles also have ``floors``: minimum score thresholds by language and text size bucket.
    """

    languages: list[str]
    prototypes: np.ndarray
    seed: int
    floors: np.ndarray | None = None

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language, cosine similarity, size bucket and threshold. Runs on executors."""
        trigrams, lengths = _extract_trigrams(texts)
        unique_trigrams, trigram_ids = factorize(trigrams)
        counts = np.bincount(
            trigram_ids * len(texts) + lengths_to_segment_ids(lengths),
            minlength=len(unique_trigrams) * len(texts),
        )
        weights = _weights(counts.astype(np.float32)).reshape(-1, len(texts))
        profiles = _l2_normalize(
            bundle(unique_trigrams, weights, self.prototypes.shape[1], self.seed)
        )
        # The last candidate is "undetermined". It scores below every language unless the text has no letters.
        similarities = np.column_stack(
            [profiles @ self.prototypes.T, np.where(lengths > 0, -np.inf, 1e-300)]
        )
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1).round(12)
        labels = pa.array([*self.languages, UNDETERMINED])
        size_buckets = np.frexp(np.count_nonzero(weights, axis=0))[1]
        thresholds = np.zeros(len(texts))
        is_known = nearest < len(self.languages)
        if self.floors is not None:
            thresholds[is_known] = self.floors[
                nearest[is_known], size_buckets[is_known]
            ]
        fields = [labels.take(nearest), scores, size_buckets, thresholds]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "size", "floor"])


def fit_profiles(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = 2048,
    seed: int = 0,
) -> LanguageProfiles:
    """Fit one prototype per language from the trigram counts of all labelled texts.

    Rows with a null label, null text or no letters are ignored; duplicate rows are counted each time.
    If no rows are usable, the profiles contain no languages. ``dimensions`` must be a multiple of 64.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions is a positive multiple of 64")
    prepare_executors(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    examples = examples.filter(col("lang").isNotNull())
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")

    def bundle_counts(batches: Batches) -> Batches:
        for lang, lang_counts in _group_by_language(batches):
            weights = _weights(lang_counts["n"].to_numpy().astype(float))[:, None]
            partial_sum = bundle(
                lang_counts["trigram"].to_numpy(), weights, dimensions, seed
            )
            yield pa.record_batch({"key": [lang], "values": [partial_sum.tobytes()]})

    counts = repartition_if_needed(examples).mapInArrow(
        _count_trigrams, "lang string, trigram bigint, n bigint"
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    bundles = sum_arrays(counts.mapInArrow(bundle_counts, "key string, values binary"))
    return LanguageProfiles(
        list(bundles),
        _l2_normalize(np.reshape(list(bundles.values()), (-1, dimensions))),
        seed,
    )


def calibrate(
    profiles: LanguageProfiles,
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    median_fraction: float = 1 / 3,
) -> LanguageProfiles:
    """Return the profiles with score thresholds that increase with text size, as scores of random text do.

    A quarter of ``labelled_docs`` is held out and scored with profiles fitted on the rest. Each threshold is
    ``median_fraction`` of the median score of correctly classified texts, minus three times the vector noise.
    Thresholds never decrease with size, which also forward-fills empty size buckets. A language without
    held-out texts has no threshold.
    """
    dimensions = profiles.prototypes.shape[1]
    examples = labelled_docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    classify = _build_classifier_udf(
        examples,
        fit_profiles(
            examples.filter(~is_held_out), dimensions=dimensions, seed=profiles.seed
        ),
    )
    scored = repartition_if_needed(
        examples.filter(is_held_out & col("lang").isNotNull())
    ).select("lang", classify("text").alias("found"))
    # Rounding limits the number of distinct values that the median aggregate has to track.
    medians = (
        scored.filter("lang = found.lang")
        .groupBy("lang", "found.size")
        .agg(F.median(F.round("found.score", 3)))
    )
    thresholds = np.zeros((len(profiles.languages), _N_SIZE_BUCKETS))
    lang_to_idx = {lang: idx for idx, lang in enumerate(profiles.languages)}
    for lang, size_bucket, median in medians.collect():
        if lang in lang_to_idx:
            thresholds[lang_to_idx[lang], size_bucket] = (
                median_fraction * median - 3 / dimensions**0.5
            )
    return replace(profiles, floors=np.maximum.accumulate(thresholds, axis=1))


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the nearest language to the whole text, and ``score``, its cosine similarity clipped at 0.

    Only the text column is used. Texts that are null, empty or have no letters get ``und`` and 0, as do
    all texts if the profiles contain no languages. Ties are broken alphabetically. All rows are kept,
    and existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction_col = temp_column_name(docs)
    classified = docs.withColumn(
        prediction_col, _build_classifier_udf(docs, profiles)(sanitize_text(text_col))
    )
    return classified.withColumns(
        {"lang_pred": col(prediction_col).lang, "score": col(prediction_col).score}
    ).drop(prediction_col)


def keep_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    min_score: float = 0.05,
) -> DataFrame:
    """Filter to rows whose text contains a letter and scores at least ``min_score`` for some language.

    Texts in an unseen script score about ``1 / sqrt(dimensions)``. Long gibberish in a known script scores higher,
    so a text must also meet its threshold if the profiles come from :func:`calibrate`. If the profiles contain
    no languages, only texts without letters are rejected. Retained rows are unchanged.
    """
    if not profiles.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    prediction_col = temp_column_name(docs)
    threshold = greatest(lit(min_score), col(prediction_col).floor)
    is_accepted = (col(prediction_col).lang != UNDETERMINED) & (
        col(prediction_col).score >= threshold
    )
    return (
        docs.withColumn(
            prediction_col,
            _build_classifier_udf(docs, profiles)(sanitize_text(text_col)),
        )
        .filter(is_accepted)
        .drop(prediction_col)
    )


def letter_vectors(code_points: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return each code point's pseudorandom vector as bits, where 0 encodes +1 and 1 encodes -1."""
    letter_seeds = mix64(
        code_points.astype(np.uint64) + np.uint64((seed + 1) << _LETTER_BITS)
    )
    return np.unpackbits(
        mix64(
            letter_seeds[:, None] + np.arange(dimensions // 64, dtype=np.uint64)
        ).view(np.uint8),
        1,
    )


def bundle(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each column of ``weights``, which has one row per trigram."""
    code_points = (
        trigrams[:, None] >> np.array([2, 1, 0]) * _LETTER_BITS
        & (1 << _LETTER_BITS) - 1
    )
    alphabet, letter_ids = factorize(code_points.ravel())
    vectors = letter_vectors(alphabet, dimensions, seed)
    first, second, third = (
        np.packbits(np.roll(vectors, shift, axis=1), axis=1) for shift in (2, 1, 0)
    )
    negative_sums = np.zeros((weights.shape[1], dimensions), weights.dtype)
    for start in range(0, len(trigrams), _TRIGRAMS):
        a, b, c = letter_ids.reshape(-1, 3)[start : start + _TRIGRAMS].T
        # Multiplying signs is equivalent to XOR on their bits.
        trigram_bits = np.unpackbits(first[a] ^ second[b] ^ third[c], axis=1)
        negative_sums += weights[start : start + _TRIGRAMS].T @ trigram_bits.astype(
            weights.dtype
        )
    return weights.sum(axis=0, dtype=float)[:, None] - 2 * negative_sums


def _build_classifier_udf(docs: DataFrame, profiles: LanguageProfiles):
    prepare_executors(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("struct<lang string, score double, size int, floor double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast_profiles.value.classify(texts[chunk])
                    for chunk in text_ranges(texts, max_rows=_TEXTS)
                ]
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return classify.asNondeterministic()


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram around each letter (0 marks a word boundary) and the trigram count per text."""
    code_points, offsets = fold(texts, letters)
    code_points = code_points.astype(np.int64)
    letter_positions = np.flatnonzero(code_points[1:-1] != 0)
    packed = (
        code_points[:-2] << _LETTER_BITS | code_points[1:-1]
    ) << _LETTER_BITS | code_points[2:]
    return packed[letter_positions], np.diff(np.searchsorted(letter_positions, offsets))


def _count_trigrams(batches: Batches) -> Batches:
    for lang, batch in _group_by_language(batches):
        chunk_counts = [
            pc.value_counts(_extract_trigrams(batch["text"][chunk])[0])
            for chunk in text_ranges(batch["text"])
        ]
        value_counts = pa.concat_arrays(chunk_counts)
        unique_trigrams, trigram_ids = factorize(
            value_counts.field("values").to_numpy()
        )
        totals = np.bincount(
            trigram_ids, value_counts.field("counts").to_numpy()
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(unique_trigrams)),
                "trigram": unique_trigrams,
                "n": totals,
            }
        )


def _group_by_language(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _weights(counts: np.ndarray) -> np.ndarray:
    """Return square-root weights scaled by 8 and rounded, so sums are exact regardless of aggregation order."""
    return np.rint(8 * np.sqrt(counts))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)
