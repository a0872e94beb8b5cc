"""Score documents for toxicity with a learned lexicon that tolerates misspellings and separates quotation from abuse.

Terms are words that are significantly overrepresented in texts labelled toxic. Levenshtein automata, intersected
with a trie of the terms, match their spelling variants. Each hit is weighted by its context window, and a logistic
regression converts a text's hits into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, log, when, xxhash64

from shipledger.llm.arrays import to_list_array, run_start_mask
from shipledger.llm.corpus import prepare_documents, text_or_empty
from shipledger.llm.lexicon import (
    LexiconHits,
    Lexicon,
    build_automaton,
    tokenize_normalized,
)
from shipledger.llm.logistic import fit_logistic, sigmoid
from shipledger.llm.minhash import compute_band_keys, compute_signatures
from shipledger.llm.tasks import (
    Columns,
    map_partitions,
    map_text_chunks,
    stage_with_shuffle_cleanup,
    filter_by_text,
)
from shipledger.llm.words import TokenizedTexts
from shipledger.operators.frames import require_columns
from shipledger.scratch import release

TOXICITY_THRESHOLD = 0.3

_CHUNK_BYTES = 1024**2
_NUM_FEATURES = 4
_L2_PENALTY = 0.3
_COPY_SHINGLE, _COPY_BANDS, _COPY_ROWS = 5, 8, 3
_HIT_SCHEMA = "struct<position: long, word: string, term: string, edits: long, strength: double, context: double>"


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, hits: LexiconHits) -> np.ndarray:
        return sigmoid(self.coefficients[0] + hits.features() @ self.coefficients[1:])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = (),
    max_labelled: int = 50_000,
    min_precision: float = 0.6,
) -> ToxicityModel:
    """Fit the model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_labelled`` documents are sampled by id hash, which also bounds the lexicon size. Exact and
    near-duplicates count once. A word becomes a term if at least ``min_precision`` of the texts containing it are
    toxic and the association is significant after correcting for the vocabulary size. Lowercase ``seed_terms`` are
    always included.

    Null ids and null labels are ignored, and conflicting labels resolve to toxic. If there are no toxic examples,
    every score is near 0.
    """
    examples = _build_training_examples(docs, labels, max_labelled)
    doc_frequencies = stage_with_shuffle_cleanup(
        map_text_chunks(
            examples, _sightings, "word string, toxic long, clean long", _CHUNK_BYTES
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    lexicon = _build_lexicon(doc_frequencies, seed_terms, min_precision)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return (
            batch["toxic"],
            *lexicon.hits(batch["text"], batch["toxic"].to_numpy()).features().T,
        )

    schema = ", ".join(
        ["toxic int", *(f"feature_{index} double" for index in range(_NUM_FEATURES))]
    )
    feature_table = map_text_chunks(
        examples, extract_features, schema, _CHUNK_BYTES
    ).toArrow()
    release(examples, doc_frequencies)
    # Append one clean example with no hits so that scores stay low when there is no training data.
    train_data = np.vstack(
        [
            np.column_stack([column.to_numpy() for column in feature_table.columns]),
            np.zeros(_NUM_FEATURES + 1),
        ]
    )
    return ToxicityModel(
        lexicon,
        fit_logistic(
            train_data[:, 1:], train_data[:, 0], np.ones(len(train_data)), _L2_PENALTY
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document with its ``doc_id``, a ``score`` from 0 to 1, and the contributing ``hits``.

    Each hit has a ``position``, the ``word`` as spelled, the matched ``term``, their edit distance (``edits``), a
    ``strength`` and a ``context`` score. Scores depend only on the text; null and empty texts score the same as any
    text without hits.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        lexicon = broadcast_model.value.lexicon
        hits = lexicon.hits(batch["text"])
        terms = pa.array(lexicon.terms, pa.string()).take(hits.term)
        hit_structs = pa.StructArray.from_arrays(
            [hits.position, hits.word, terms, hits.edits, hits.strength, hits.context],
            ["position", "word", "term", "edits", "strength", "context"],
        )
        hits_by_doc = to_list_array(
            hit_structs, np.searchsorted(hits.text, np.arange(len(batch) + 1))
        )
        return batch["doc_id"], broadcast_model.value.scores(hits), hits_by_doc

    schema = f"doc_id long, score double, hits array<{_HIT_SCHEMA}>"
    return map_text_chunks(
        prepare_documents(docs).select("doc_id", "text"),
        score_batch,
        schema,
        _CHUNK_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``, filtering without a shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def is_clean(texts: pa.Array) -> np.ndarray:
        return (
            broadcast_model.value.scores(broadcast_model.value.lexicon.hits(texts))
            < threshold
        )

    return filter_by_text(docs, text_or_empty(), is_clean, _CHUNK_BYTES)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would make any rare word in them look like a term."""
    require_columns(labels, ["doc_id", "toxic"], "The labels")
    binary_labels = labels.select(
        col("doc_id").cast("long"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    sample = binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled_docs = (
        prepare_documents(docs).drop("row").join(broadcast(sample), "doc_id")
    )

    def minhash_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], compute_signatures(
            TokenizedTexts(batch["text"]), _COPY_SHINGLE, _COPY_BANDS * _COPY_ROWS
        )

    signatures = map_text_chunks(
        labelled_docs, minhash_batch, "doc_id long, signature binary"
    )
    bands = signatures.select(
        "doc_id",
        explode(compute_band_keys("signature", _COPY_BANDS, _COPY_ROWS)).alias("band"),
    )
    first_in_band_counts = (
        bands.groupBy("band")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    deduplicated_ids = stage_with_shuffle_cleanup(
        first_in_band_counts.where(col("count") >= _COPY_BANDS).select("doc_id")
    )
    examples = stage_with_shuffle_cleanup(
        labelled_docs.join(broadcast(deduplicated_ids), "doc_id").drop("doc_id")
    )
    release(deduplicated_ids)
    return examples


def _sightings(batch: pa.RecordBatch) -> Columns:
    """Return each word's document frequency in toxic and in clean texts."""
    words = tokenize_normalized(batch["text"])
    vocabulary, word_ids = words.vocabulary()
    pair_keys = np.sort(word_ids.astype(np.int64) * len(batch) + words.text_of)
    word_indices, text_indices = np.divmod(
        pair_keys[run_start_mask(pair_keys)], len(batch)
    )
    is_toxic = batch["toxic"].to_numpy()[text_indices] == 1
    return vocabulary, *(
        np.bincount(word_indices[mask], minlength=len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )


def _build_lexicon(
    doc_frequencies: DataFrame, seed_terms: Sequence[str], min_precision: float
) -> Lexicon:
    toxic, clean = col("toxic"), col("clean")
    vocab_size, toxic_total, clean_total = (
        doc_frequencies.agg(count("*"), F.sum(toxic), F.sum(clean)).fillna(0).first()
    )
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)

    def log_likelihood_term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (rate * (toxic + clean)))
        ).otherwise(0)

    # By the Chernoff bound, at most one word is expected to reach a log-likelihood ratio of log(vocab_size) by chance.
    is_significant = log_likelihood_term(toxic, base_rate) + log_likelihood_term(
        clean, 1 - base_rate
    ) >= math.log(vocab_size + 1)
    meets_precision = toxic >= max(min_precision, base_rate) * (toxic + clean)
    term_rows = doc_frequencies.where(is_significant & meets_precision).collect()
    term_rows.sort(key=lambda row: (-row.toxic, row.word))
    terms = list(dict.fromkeys([*seed_terms, *(row.word for row in term_rows)]))

    def filter_fuzzy_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        automaton = build_automaton(terms)
        return (
            batch.filter(automaton.nearest(batch["word"])[0] >= 0).columns
            for batch in batches
        )

    spellings = map_partitions(
        doc_frequencies, filter_fuzzy_matches, "word string, toxic long, clean long"
    ).collect()
    return Lexicon(
        terms,
        {word: (toxic, clean) for word, toxic, clean in sorted(spellings)},
        base_rate,
    )
