"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters' vectors, each
rotated by its position. A text's profile is the sum of its trigram vectors, and a language's prototype is the sum
of its texts' profiles. A text is assigned the language whose prototype has the highest cosine similarity.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.llm.documents import with_struct_fields
from decklens.llm.tokens import (
    Lists,
    decode_texts,
    batched_text_udf,
    mix64,
    slice_by_bytes,
)
from decklens.operators.parameters import collect_parameters
from decklens.schemas import Batches

UNDETERMINED = "und"
SPACE_CODE_POINT = ord(" ")
CODE_POINT_BITS = 21
TRIGRAMS_AT_ONCE = 2048
PROFILE_BYTES = 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """One unit vector per language, in the order of `languages`."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(docs: DataFrame, dimensions: int = 2048) -> LanguagePrototypes:
    """Fit one prototype per `lang` by summing the profiles of its texts.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    Tasks emit only partial sums, and one value per language and dimension is collected, subject to a size check.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64, and 192 at least")
    labelled = docs.select("lang", "text").dropna()
    partial_sums = labelled.mapInArrow(
        partial(_sum_vectors_by_language, dimensions),
        "lang string, vector array<bigint>",
    )
    totals = collect_parameters(
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    vectors = totals.pivot(index="lang", columns="pos", values="sum(col)").reindex(
        columns=range(dimensions)
    )
    vectors = vectors[vectors.any(axis=1)]
    return LanguagePrototypes(
        list(vectors.index), _normalise_rows(vectors.to_numpy(float))
    )


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1) to every row, based only on the full `text`.

    The result is `und` and 0 if the text is null or has no letters, or if there are no prototypes. Ties resolve to
    the first language. Existing columns with these two names are replaced and all others are kept. Rows are
    classified independently and without a shuffle, so duplicates get the same result and empty input stays empty.
    """
    return with_struct_fields(docs, _predict_language(prototypes), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    prototypes: LanguagePrototypes,
    languages: Sequence[str] | None = None,
    min_score: float = 0.08,
) -> DataFrame:
    """Return the unmodified rows whose predicted language is in `languages` (default: any fitted language).

    Unrelated profiles have a cosine similarity of about +/-1/sqrt(dimensions), so `min_score` rejects unknown scripts.
    """
    prediction = _predict_language(prototypes)
    allowed_languages = list(prototypes.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def generate_letter_vectors(
    letters: np.ndarray, dimensions: int, rotation: int
) -> np.ndarray:
    """Generate bit-packed pseudorandom vectors, rotated by 64 positions per step. A set bit represents -1.

    Generation is deterministic, so every task derives the same vectors.
    """
    columns = np.roll(np.arange(dimensions // 64, dtype=np.uint64), rotation)
    return mix64(mix64(letters.astype(np.uint64))[:, None] + columns)


def profiles(texts: pa.Array, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a matrix whose row `i` is the sum of the trigram vectors of all texts with group id `i`."""
    text_trigrams = _extract_trigrams(texts)
    encoded = pc.dictionary_encode(text_trigrams.values)
    trigrams = encoded.dictionary.to_numpy()
    trigram_ids = encoded.indices.to_numpy()
    group_profiles = np.zeros((group_ids.max() + 1, dimensions))
    chunk_ids = trigram_ids // TRIGRAMS_AT_ONCE
    flat_indices = np.repeat(group_ids * TRIGRAMS_AT_ONCE, text_trigrams.sizes())
    flat_indices += trigram_ids % TRIGRAMS_AT_ONCE
    for chunk_id, start in enumerate(range(0, len(trigrams), TRIGRAMS_AT_ONCE)):
        bits = _encode_trigrams(trigrams[start : start + TRIGRAMS_AT_ONCE], dimensions)
        counts = np.bincount(
            flat_indices[chunk_ids == chunk_id],
            minlength=len(group_profiles) * TRIGRAMS_AT_ONCE,
        )
        counts = counts.reshape(len(group_profiles), -1)[:, : len(bits)]
        nonempty = np.flatnonzero(totals := counts.sum(axis=1))
        group_profiles[nonempty] += totals[nonempty, None] - 2 * (
            counts[nonempty].astype(np.float32) @ bits.astype(np.float32)
        )
    return group_profiles


def _predict_language(prototypes: LanguagePrototypes) -> Column:
    return batched_text_udf(
        partial(_find_nearest_prototype, prototypes),
        "lang_pred string, score double",
        PROFILE_BYTES,
    )("text")


def _find_nearest_prototype(
    prototypes: LanguagePrototypes, texts: pa.Array
) -> pa.Array:
    vectors = _normalise_rows(
        profiles(texts, np.arange(len(texts)), prototypes.vectors.shape[1])
    )
    similarities = np.where(
        vectors.any(axis=1)[:, None], vectors @ prototypes.vectors.T, -np.inf
    ).round(12)
    similarities = np.column_stack([np.full(len(texts), -np.inf), similarities])
    labels = pa.array([UNDETERMINED, *prototypes.languages]).take(
        similarities.argmax(axis=1)
    )
    return pa.StructArray.from_arrays(
        [labels, similarities.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
    )


def _sum_vectors_by_language(dimensions: int, batches: Batches) -> Batches:
    sums: dict[str, np.ndarray] = {}
    for block in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], row_bytes=PROFILE_BYTES)
    ):
        languages = block["lang"].dictionary_encode()
        language_profiles = profiles(
            block["text"], languages.indices.to_numpy(), dimensions
        ).astype(np.int64)
        for language, profile in zip(
            languages.dictionary.to_pylist(), language_profiles
        ):
            sums[language] = sums.get(language, 0) + profile
    if sums:
        yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})


def _extract_trigrams(texts: pa.Array) -> Lists:
    """Extract each text's trigrams as integers packing three code points. Runs of non-letters collapse to one space."""
    padded = [f" {text} " for text in decode_texts(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if chr(code_point).isalpha()
            else SPACE_CODE_POINT
        )
    normalised = Lists.of_sizes(char_map[code_points], [len(text) for text in padded])
    is_letter = normalised.values != SPACE_CODE_POINT
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[normalised.offsets[:-1]] = True
    letters, offsets = normalised.where(keep_mask)

    is_complete = np.ones(len(letters), bool)
    is_complete[offsets[1:] - 1] = is_complete[np.maximum(offsets[1:] - 2, 0)] = False
    trigrams = (
        letters << CODE_POINT_BITS | np.roll(letters, -1)
    ) << CODE_POINT_BITS | np.roll(letters, -2)
    return Lists(trigrams, offsets).where(is_complete)


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    packed_vectors = np.uint64(0)
    for position in range(3):
        letters = trigrams >> position * CODE_POINT_BITS & (1 << CODE_POINT_BITS) - 1
        packed_vectors = packed_vectors ^ generate_letter_vectors(
            letters, dimensions, position
        )
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
