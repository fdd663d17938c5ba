"""Language identification with one unigram subword model per language.

All languages share the subword pieces of a public tokenizer and differ only in their probabilities,
which are learned by expectation maximization (EM) as in Kudo, "Subword Regularization" (2018). A
text's likelihood is summed over all segmentations. Pieces do not cross word boundaries, so the sum
factorizes over words, and the forward algorithm runs once per distinct word prefix. Words are
lowercased sequences of letters and non-ASCII characters.
"""

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcask.llm.documents import chunk_slices, map_text_chunks, flatten_struct
from starcask.llm.lattice import Lattice, Vocabulary
from starcask.llm.words import Words, bytes_matching, to_struct_array
from starcask.sources.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 300
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_NON_LETTER_BYTES = bytes_matching(rb"[^A-Za-z\x80-\xff]")
_SMOOTHING = 0.1
# Larger chunks have a higher share of repeated words, which are only processed once.
_TEXT_CHUNK_BYTES = 1 << 22
# Limits per lattice: total word bytes, and bytes times languages.
_LATTICE_BYTES, _LATTICE_CELLS = 1 << 20, 1 << 22


class LanguageModel(NamedTuple):
    """Log priors per language and a piece-by-language matrix of log probabilities."""

    languages: list[str]
    vocabulary: Vocabulary
    priors: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with one row per text and one column per language."""
        words = _words(texts)
        distinct, codes = words.distinct()
        slices = chunk_slices(
            distinct, min(_LATTICE_BYTES, _LATTICE_CELLS // len(self.languages))
        )
        per_word = np.concatenate(
            [
                Lattice(distinct[s], self.vocabulary).log_likelihoods(self.pieces)
                for s in slices
            ]
        )
        row_ids = np.repeat(np.arange(len(texts)), words.counts)
        return np.column_stack(
            [np.bincount(row_ids, col[codes], len(texts)) for col in per_word.T]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = (self.log_likelihoods(texts) + self.priors)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[joint.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level tokenizer's rank file, where each line starts with a Base64-encoded piece.

    The file is only needed on the submitting machine. The path defaults to `VOCABULARY_FILE` in the
    directory set by the TOKENIZER_DIR environment variable.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
    ) as file:
        return Vocabulary(base64.b64decode(line.split(b" ")[0]) for line in file)


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, n_iter: int = 3
) -> LanguageModel:
    """Train on the full ``text`` of all rows with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. Texts are read once to compute word counts. Each of the ``n_iter`` EM
    iterations runs on those counts and collects only one count per language and piece.

    Raises:
        ValueError: There are more than `MAX_LANGUAGES` languages. The limit bounds the model size.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    priors = np.log(
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    )
    uniform = np.full(
        (len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)), np.float32
    )
    model = LanguageModel(list(doc_counts), vocabulary, priors, uniform)
    if not doc_counts:
        return model
    language_index = F.array_position(F.lit(model.languages), F.col("lang")) - 1
    word_counts = materialize(
        labelled.select(language_index.alias("language"), "text")
        .mapInArrow(_count_words, "language long, word binary, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("language", "word")
    )
    for _ in range(n_iter):
        model = model._replace(pieces=_reestimate_piece_probs(word_counts, model))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only each row's full text.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model had
    no training data. Ties go to the language that sorts first.
    """
    result = map_text_chunks(
        model.identify, "lang_pred string, score double", _TEXT_CHUNK_BYTES
    )
    return flatten_struct(docs, result)


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _NON_LETTER_BYTES, fold_case=False)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in chunk_slices(batch["text"], _TEXT_CHUNK_BYTES):
            words, counts = pc.value_counts(
                _words(batch["text"][chunk]).values
            ).flatten()
            columns = [pa.repeat(language, len(words)), words.cast(pa.binary()), counts]
            yield pa.record_batch(columns, names=["language", "word", "count"])


def _reestimate_piece_probs(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one EM iteration, re-estimating piece log probabilities from their expected counts."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.pieces.shape)
        for language, batch in _split_by_language(batches):
            for chunk in chunk_slices(batch["word"], _LATTICE_BYTES):
                lattice = Lattice(batch["word"][chunk], model.vocabulary)
                frequencies = batch["count"][chunk].to_numpy()
                counts[:, language] += lattice.expected_uses(
                    model.pieces[:, language], frequencies
                )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "uses": counts.take(nonzero)})

    sums = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, counts = (column.to_numpy() for column in sums.toArrow().columns)
    smoothed_counts = np.full(model.pieces.shape, _SMOOTHING)
    smoothed_counts.flat[flat_indices] += counts
    return np.float32(np.log(smoothed_counts / smoothed_counts.sum(axis=0)))
