"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a language or document by descending frequency. The
n-grams are one to three characters long, taken from lowercased, space-padded words. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridedemand.llm.arrays import concat_ranges
from ridedemand.llm.documents import PassthroughColumns, text_bytes
from ridedemand.operators.ranking import top_k_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 10_000
# Text in a script that no profile covers scores 0; a single known word scores well above this.
MIN_SCORE = 0.1

type Profiles = dict[str, list[str]]

_BATCH_CHARS = 1 << 18
# Each n-gram is packed into an integer, using this many bits per code point.
_CODE_POINT_BITS = 21


def build_language_profiles(
    labelled_df: DataFrame, profile_size: int = PROFILE_SIZE
) -> Profiles:
    """Return the ``profile_size`` most frequent n-grams per ``lang``, using each full ``text``.

    Ties are broken by shorter n-gram, then by lower code points. Rows with a null language or no
    letters are ignored, and duplicate rows are each counted. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` languages, to bound the data collected to the driver and sent to tasks.
    """
    examples = labelled_df.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    )
    counts = (
        examples.filter("lang IS NOT NULL")
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_k_per_group(
        counts, ["lang"], [F.desc("count"), "gram"], profile_size, "rank"
    )
    profiles_df = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram"))).gram
    )
    profile_rows = profiles_df.limit(MAX_LANGUAGES + 1).collect()
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in sorted(profile_rows)
    }


def identify_language(
    documents: DataFrame, profiles: Profiles, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed only from each row's full ``text``.

    Each of the text's top ``profile_size`` n-grams adds its rank difference to the distance, or
    ``profile_size`` if the language profile lacks it. The score is 1 - distance / maximum distance.
    Ties are broken by language name. Null texts and texts with no letters get ``und`` and 0, as do
    all texts if ``profiles`` is empty. Rows, including duplicates, are classified independently.
    Input columns are preserved, except that existing ``lang_pred`` and ``score`` are overwritten.
    """
    passthrough = PassthroughColumns(documents)
    scored_df = passthrough.beside(
        _predict_language(profiles, profile_size).alias("verdict")
    )
    return passthrough.restore(
        scored_df, lang_pred=scored_df.verdict.lang_pred, score=scored_df.verdict.score
    )


def filter_by_language_score(
    documents: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    profile_size: int = PROFILE_SIZE,
) -> DataFrame:
    """Keep rows, unchanged, where :func:`identify_language` finds a language with a score of at
    least ``min_score``."""
    prediction = _predict_language(profiles, profile_size)
    return documents.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _predict_language(profiles: Profiles, profile_size: int) -> Column:
    languages = sorted(profiles)
    entries = sorted(
        (_encode_ngram(ngram), lang_id, rank)
        for lang_id, lang in enumerate(languages)
        for rank, ngram in enumerate(profiles[lang][:profile_size])
    )
    profile_ngrams, lang_ids, profile_ranks = (
        np.array(entries, np.int64).reshape(-1, 3).T.copy()
    )

    def classify(text: bytes, letter_table: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text, letter_table)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        match_starts = np.searchsorted(profile_ngrams, top_ngrams)
        match_counts = (
            np.searchsorted(profile_ngrams, top_ngrams, "right") - match_starts
        )
        match_indices = concat_ranges(match_starts, match_counts)
        out_of_place = np.abs(
            profile_ranks[match_indices]
            - np.repeat(np.arange(len(top_ngrams)), match_counts)
        )
        raw_scores = np.bincount(
            lang_ids[match_indices], profile_size - out_of_place, len(languages)
        )
        return languages[raw_scores.argmax()], raw_scores.max() / (
            profile_size * len(top_ngrams)
        )

    @F.arrow_udf("lang_pred string, score double")
    def nearest_profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _letter_table()
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [classify(text.as_py(), letter_table) for text in texts], result_type
            )

    return nearest_profile(text_bytes())


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts_by_lang[lang].append(text.as_buffer())
        for lang, texts in texts_by_lang.items():
            ngrams, counts = _count_ngrams(b" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )


def _count_ngrams(
    text: bytes, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct encoded n-grams in ascending order, and their counts."""
    padded = f" {text.decode(errors='replace').lower()}  "
    batch_counts = []
    for start in range(0, len(padded) - 2, _BATCH_CHARS):
        code_points = np.frombuffer(
            padded[start : start + _BATCH_CHARS + 2].encode("utf-32-le"), "<u4"
        )
        is_letter = letter_table[code_points]
        symbols = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
        in_word = is_letter[1:-1]
        bigrams = symbols[:-2] << _CODE_POINT_BITS | symbols[1:-1]
        trigrams = bigrams << _CODE_POINT_BITS | symbols[2:]
        ngrams = [
            symbols[1:-1][in_word],
            bigrams[in_word | is_letter[:-2]],
            trigrams[in_word],
        ]
        batch_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(batch_counts) == 1:
        return batch_counts[0]
    ngrams, counts = map(np.concatenate, zip(*batch_counts))
    distinct_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _encode_ngram(ngram: str) -> int:
    return reduce(lambda acc, char: acc << _CODE_POINT_BITS | ord(char), ngram, 0)


def _decode_ngram(encoded: int) -> str:
    return (
        _decode_ngram(encoded >> _CODE_POINT_BITS) + chr(encoded % 2**_CODE_POINT_BITS)
        if encoded
        else ""
    )
