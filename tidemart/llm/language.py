"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tidemart.llm.arrays import (
    SPACE,
    to_normalised_code_points,
    run_start_mask,
    slice_texts_by_bytes,
)
from tidemart.llm.corpus import doc_id, ship_package_to_workers, text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
# At four bytes per feature per language, this caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

_NUM_FEATURES = 1 << FEATURE_BITS
_BATCH_CHARS = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``log_probabilities`` has shape (languages, features), with zeros for unseen features."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        log_odds = np.zeros((len(self.languages), len(texts)))
        total_ngrams, known_ngrams = np.zeros((2, len(texts)))
        is_known = self.log_probabilities[0] != 0
        for rows, features, counts in iter_sparse_ngram_counts(texts):
            row_starts = np.flatnonzero(run_start_mask(rows))
            total_ngrams[rows[row_starts]] += np.add.reduceat(counts, row_starts)
            known_ngrams[rows[row_starts]] += np.add.reduceat(
                is_known.take(features) * counts, row_starts
            )
            for language_log_odds, weights in zip(log_odds, self.log_probabilities):
                language_log_odds[rows[row_starts]] += np.add.reduceat(
                    weights.take(features) * counts, row_starts
                )
        # Rescale because every character was counted once per n-gram length.
        log_odds = log_odds / MAX_NGRAM_LENGTH + self.log_priors[:, None]
        score = (
            known_ngrams
            / np.maximum(total_ngrams, 1)
            / np.exp(log_odds - log_odds.max(axis=0)).sum(axis=0)
        )
        language = pa.array(self.languages).take(log_odds.argmax(axis=0))
        has_letter = pa.array(
            [any(map(str.isalpha, text.as_py())) for text in texts], pa.bool_()
        )
        columns = [
            pc.if_else(has_letter, language, UNDETERMINED),
            pc.if_else(has_letter, score, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, documents_per_language: int = 10_000, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full text of documents with a non-null ``lang``.

    Languages with more than ``documents_per_language`` documents are downsampled by hash to about that
    many, but priors use the full counts. N-grams are counted per task and aggregated in Spark, so only
    the count matrix is collected. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    ship_package_to_workers(docs.sparkSession)
    labelled = docs.select(
        doc_id(), col("lang").cast("string"), text_or_empty()
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageModel((), np.empty(0), np.empty((0, _NUM_FEATURES), np.float32))
    language_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
        "int"
    )
    doc_count = lit(list(doc_counts.values()))[language_index]
    sample = labelled.filter(
        pmod(xxhash64("doc_id", "text"), doc_count) < documents_per_language
    )
    totals = (
        sample.select(language_index.alias("language"), "text")
        .mapInArrow(_count_features, "language INT, feature INT, count BIGINT")
        .groupBy("language", "feature")
        .agg(F.sum("count").cast("float"))
        .toArrow()
    )
    languages, features, values = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(doc_counts), _NUM_FEATURES), np.float32)
    counts[languages, features] = values
    # Features not seen in any language carry no signal, so exclude them from smoothing.
    is_known = counts.any(axis=0)
    smoothed = counts[:, is_known] + np.float32(smoothing)
    counts[:, is_known] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(doc_counts),
        np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
        counts,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang_pred`` and ``score``.

    The score is the language's posterior probability times the fraction of the text's n-grams seen in
    training, so text in an unseen script is not mistaken for the most common language. Predictions use
    only the text, without truncation. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if the model is empty. Ties go to the first language in sort order. Duplicate rows
    and null IDs each get a row, other columns are ignored, and empty input returns no rows. No shuffle
    is needed.
    """
    return docs.select(
        doc_id(), _make_predict_udf(docs, model)(text_or_empty()).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, predicted as a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Texts that are null or have no letters are
    always dropped. An empty model drops only those.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _make_predict_udf(docs, model)(text_or_empty())
    allowed_languages = sorted(
        set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def iter_sparse_ngram_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded-size (rows, features, counts) chunks that sum to the sparse text-by-feature count matrix.

    Rows are ascending. Case is ignored, and each run of word separators is collapsed to one space.
    """
    for chunk in slice_texts_by_bytes(texts, _BATCH_CHARS):
        code_points, bounds = to_normalised_code_points(texts[chunk], "LM")
        rows = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.uint32) << FEATURE_BITS, np.diff(bounds)
        )
        keep_mask = (code_points != SPACE) | (np.roll(code_points, 1) != SPACE)
        code_points = code_points[keep_mask]
        rows = rows[keep_mask]
        for start in range(0, len(code_points), _BATCH_CHARS):
            cells = np.sort(
                np.concatenate(
                    list(_iter_ngram_cells(code_points[start:], rows[start:]))
                )
            )
            run_starts = np.flatnonzero(run_start_mask(cells))
            unique_cells = cells[run_starts]
            yield chunk.start + (
                unique_cells >> FEATURE_BITS
            ), unique_cells % _NUM_FEATURES, np.diff(run_starts, append=len(cells))


def _iter_ngram_cells(
    code_points: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield packed (row, feature) indices for each n-gram length.

    Includes only n-grams that start in the first ``_BATCH_CHARS`` characters and do not cross a text boundary.
    """
    hashes = np.ones(min(len(code_points), _BATCH_CHARS), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        chars = code_points[offset : offset + _BATCH_CHARS]
        size = len(chars)
        hashes = (hashes[:size] ^ chars) * _HASH_MULTIPLIER
        yield (rows[:size] | hashes >> (32 - FEATURE_BITS))[
            rows[:size] == rows[offset : offset + size]
        ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            for _, features, counts in iter_sparse_ngram_counts(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                np.add.at(totals[language.as_py()], features, counts)
    for language, counts in totals.items():
        features = np.flatnonzero(counts).astype(np.int32)
        columns = {
            "language": np.full_like(features, language),
            "feature": features,
            "count": counts[features],
        }
        yield pa.record_batch(columns)


def _make_predict_udf(
    docs: DataFrame, model: LanguageModel
) -> Callable[[Column], Column]:
    if not model.languages:
        return lambda _: struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    ship_package_to_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict
