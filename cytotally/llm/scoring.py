"""Score documents by masked pseudo-likelihood, using a network trained on the corpus itself.

Each word is predicted from its left and right context, and a document's score is the sum of
those conditional log-probabilities (Besag, 1975; Salazar et al., "Masked Language Model Scoring",
2020).

The model is stored in two tables that grow with the corpus. The vocabulary holds the exact count
of every distinct word. The parameter table holds the learned weights, including an embedding for
each sufficiently frequent word. The network predicts word classes: the most frequent words each
have their own class, and the rest share one class per frequency band, with its probability split
in proportion to their counts.

Documents are hash-partitioned by id and text into lanes, and are encoded once per lane.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cytotally.functions.sql import aggregate, extend
from cytotally.llm import window_network as network
from cytotally.llm.bundles import bundle_rows, explode_bundles
from cytotally.llm.corpus import TEXT, most_frequent_words
from cytotally.llm.parameter_table import (
    UPDATES_SCHEMA,
    VECTOR_DIM,
    ParameterTable,
    bundle_updates,
)
from cytotally.session import shuffle_partitions
from cytotally.sources.scratch import materialize_compact
from cytotally.sources.tables import small_table

_BANDS = 64
_MIN_COUNT = 100

# Additive smoothing: add 0.5 to every count, and reserve 0.5 each for _UNSEEN_WORDS unseen words.
_PRIOR_COUNT, _UNSEEN_WORDS = 0.5, 1 << 20

# Lanes are sized from byte lengths because word counts are not available yet.
# _LANES_PER_BUCKET is the target ratio of lanes to shuffle buckets.
_LANE_WORDS = 500_000
_BYTES_PER_WORD = 6
_LANES_PER_BUCKET = 4

# A symbol stores the class in its high bits and a word hash (for a band, the class again) in the
# low _HASH_BITS. The document boundary sorts last, and the network's shared layer rows sort first.
_HASH_BITS = 51
_EDGE_SYMBOL = 2**63 - 1
_FIRST_LAYER_SYMBOL = -(2**63)

_SPLIT_SCHEMA = pa.schema(
    {
        "lane": pa.int64(),
        "doc_id": pa.int64(),
        "draw": pa.int64(),
        "codes": pa.binary(),
        "bucket": pa.int64(),
        "words": pa.binary(),
        "n": pa.list_(pa.int32()),
    }
)
_LOOKUP_SCHEMA = "lane long, bucket long, symbol array<long>, log_share array<float>"
_SCORES_SCHEMA = "doc_id long, n_words long, log_likelihood double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Each epoch processes the lanes (about ``lane_words`` words each) in ``merges`` groups, or
    shares. Lanes in a share train in parallel from the same weights, and their updates are then
    averaged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron",
    2010). By default, ``merges`` is derived from the corpus size. Words seen at least ``min_count``
    times get their own embedding.
    """

    epochs: int = 1
    merges: int | None = None
    lane_words: int = _LANE_WORDS
    learning_rate: float = 0.02
    seed: int = 0
    min_count: int = _MIN_COUNT

    def __post_init__(self) -> None:
        sizes = (
            1 if self.merges is None else self.merges,
            self.lane_words,
            self.min_count,
        )
        if self.epochs < 0 or min(sizes) < 1:
            raise ValueError("Epochs must not be negative, and sizes must be positive.")


@dataclass(frozen=True)
class MaskedModel:
    """A class-based masked language model.

    ``vocabulary`` holds each word's count, symbol and class, and ``totals`` holds the smoothed
    count of each class. ``learned`` holds deltas from the initial weights, which are derived from
    ``totals`` and ``seed``.
    """

    vocabulary: DataFrame
    totals: np.ndarray
    seed: int
    learned: ParameterTable

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return word counts and pseudo-log-likelihoods for a small list of texts."""
        table = pa.table(
            {"doc_id": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
        )
        docs = self.vocabulary.sparkSession.createDataFrame(table)
        scores = score_documents(docs, self).toArrow().sort_by("doc_id")
        return scores["n_words"].to_numpy(), scores["log_likelihood"].to_numpy()


def train_model(docs: DataFrame, **options) -> MaskedModel:
    """Build the vocabulary, then train on every word of every document once per epoch.

    ``options`` are passed to ``TrainingConfig``. The result depends on the rows and the seed, but
    not on input partitioning. The model's tables are stored in the session's shared directory.
    """
    return _train(docs, TrainingConfig(**options))[0]


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute each document's ``n_words``, total ``log_likelihood`` and ``pseudo_perplexity``.

    Lower perplexity means the text is more similar to the training data. A text with no words has
    a log-likelihood of 0 and a null perplexity.
    """
    n_lanes = 1 + _estimate_words(docs) // _LANE_WORDS
    return _score(
        _encode(_tokenize_documents(docs, n_lanes), n_lanes, model), n_lanes, model
    )


def score_corpus(docs: DataFrame, **options) -> DataFrame:
    """Train on ``docs`` and score them as ``score_documents`` does, encoding them only once."""
    model, encoded, n_lanes = _train(docs, TrainingConfig(**options))
    return _score(encoded, n_lanes, model)


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its exact count ``n``."""
    return _sum_word_counts(
        _tokenize_documents(docs, 1 + _estimate_words(docs) // _LANE_WORDS)
    )


def build_frequency_model(
    counts: DataFrame, seed: int = 0, min_count: int = _MIN_COUNT
) -> MaskedModel:
    """Build an untrained model that predicts unigram frequencies with add-0.5 smoothing.

    A word gets its own symbol if it has its own class or occurs at least ``min_count`` times.
    Out-of-vocabulary words fall in the same frequency band as words seen once.
    """
    spark = counts.sparkSession
    n_classes = network.N_CLASSES
    top_words = most_frequent_words(counts, n_classes - _BANDS)
    band_width = math.log(1 + (top_words[-1].n if top_words else 1)) / _BANDS
    ranks = small_table(
        spark, enumerate(row.word for row in top_words), "rank int, word binary"
    )
    classified = extend(
        counts.join(ranks.hint("broadcast"), "word", "left"),
        word_class=f"coalesce(rank, {n_classes - 1} - floor(ln(n) / {band_width}D))",
    )
    hash_expr = f"shiftrightunsigned(xxhash64(word), {64 - _HASH_BITS})"
    symbol_expr = f"""shiftleft(word_class, {_HASH_BITS})
        + if(rank IS NULL AND n < {min_count}, word_class, {hash_expr}) AS symbol"""
    vocabulary = classified.selectExpr("word", "n", symbol_expr, "word_class")

    sums = aggregate(
        vocabulary, ["word_class"], total=f"sum(n + {_PRIOR_COUNT}D)"
    ).toArrow()
    totals = np.full(n_classes, _PRIOR_COUNT)
    totals[sums["word_class"].to_numpy()] = sums["total"].to_numpy()
    totals[-1] += _PRIOR_COUNT * _UNSEEN_WORDS
    return MaskedModel(vocabulary, totals, seed, ParameterTable.empty(spark))


def choose_merge_count(n_words: int, lane_words: int) -> int:
    """Return the merges per epoch: one per doubling of the corpus beyond one lane, minimum 3."""
    return max(3, (n_words // lane_words).bit_length())


def _estimate_words(docs: DataFrame) -> int:
    n_bytes = aggregate(docs, [], n="coalesce(sum(octet_length(text)), 0)").first().n
    return n_bytes // _BYTES_PER_WORD


def _choose_bucket_count(spark: SparkSession, n_lanes: int) -> int:
    return max(shuffle_partitions(spark), n_lanes // _LANES_PER_BUCKET)


def _tokenize_documents(docs: DataFrame, n_lanes: int, n_shares: int = 1) -> DataFrame:
    """Partition documents into lanes, then tokenize and dictionary-encode each lane.

    A lane has one row per bucket with its distinct ``words`` and their counts, and one row per
    document with its ``codes``. A word's code is its index in the lane's bucket-ordered word list.
    """
    n_buckets = _choose_bucket_count(docs.sparkSession, n_lanes)

    def tokenize_lane(lane: pa.Table) -> pa.Table:
        tokens = pc.ascii_split_whitespace(lane["text"].combine_chunks())
        words = tokens.flatten().cast(pa.binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        sizes = np.bincount(
            tokens.value_parent_indices().to_numpy()[is_word], minlength=len(lane)
        )
        encoded = words.filter(is_word).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct = encoded.dictionary
        hashes = np.fromiter(
            map(crc32, distinct.to_numpy(zero_copy_only=False)), np.int64
        )
        entries = {
            "bucket": hashes % n_buckets,
            "word": distinct,
            "code": np.arange(len(distinct)),
            "n": np.bincount(codes),
        }
        bundles = bundle_rows(pa.table(entries), "bucket", lane=lane["lane"][0].as_py())
        indices = np.argsort(pc.list_flatten(bundles["code"]).to_numpy()).astype(
            np.int32
        )
        doc_codes = [
            doc.tobytes() for doc in np.split(indices[codes], np.cumsum(sizes)[:-1])
        ]
        tables = [
            lane.drop_columns("text").append_column("codes", [doc_codes]),
            bundles.append_column("words", pc.binary_join(bundles["word"], b" ")),
        ]
        return (
            pa.concat_tables(tables, promote_options="default")
            .select(_SPLIT_SCHEMA.names)
            .cast(_SPLIT_SCHEMA)
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    assigned = extend(
        extend(texts, draw="xxhash64(doc_id, text)"), lane=f"pmod(draw, {n_lanes})"
    )
    lanes = assigned.groupBy("lane").applyInArrow(
        tokenize_lane, from_arrow_schema(_SPLIT_SCHEMA)
    )
    return _partition_by_share(lanes, n_shares)


def _unpack_words(bundles: pa.Table) -> pa.ListArray:
    return pc.split_pattern(bundles["words"].combine_chunks(), b" ")


def _sum_word_counts(tokenized: DataFrame) -> DataFrame:
    def sum_bucket(bucket: pa.Table) -> pa.Table:
        encoded = _unpack_words(bucket).flatten().dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), pc.list_flatten(bucket["n"]).to_numpy()
        )
        return pa.table({"word": encoded.dictionary, "n": counts.astype(np.int64)})

    bundles = tokenized.where("bucket IS NOT NULL").select("bucket", "words", "n")
    return materialize_compact(
        bundles.groupBy("bucket").applyInArrow(sum_bucket, "word binary, n long")
    )


def _encode(
    tokenized: DataFrame, n_lanes: int, model: MaskedModel, n_shares: int = 1
) -> DataFrame:
    """Return each lane's encoded texts and, per bucket, each code's ``symbol`` and ``log_share``.

    ``log_share`` is the log-probability of the word given its class.
    """
    totals = model.totals

    def look_up_words(bundles: pa.Table, vocabulary: pa.Table) -> pa.Table:
        words = _unpack_words(bundles)
        oov_class = len(totals) - 1
        indices = pc.index_in(words.flatten(), vocabulary["word"].combine_chunks())
        symbols = (
            vocabulary["symbol"]
            .take(indices)
            .fill_null(oov_class << _HASH_BITS | oov_class)
            .to_numpy()
        )
        counts = vocabulary["n"].take(indices).fill_null(0).to_numpy() + _PRIOR_COUNT
        log_shares = np.log(counts / totals[symbols >> _HASH_BITS]).astype(np.float32)
        lists = (
            pa.ListArray.from_arrays(words.offsets, values)
            for values in (symbols, log_shares)
        )
        columns = [bundles["lane"], bundles["bucket"], *lists]
        return pa.table(columns, ["lane", "bucket", "symbol", "log_share"])

    bucket_expr = (
        f"crc32(word) % {_choose_bucket_count(tokenized.sparkSession, n_lanes)}"
    )
    lane_words = tokenized.where("bucket IS NOT NULL").select("bucket", "lane", "words")
    vocab_by_bucket = extend(
        model.vocabulary.drop("word_class"), bucket=bucket_expr
    ).groupBy("bucket")
    lookups = (
        lane_words.groupBy("bucket")
        .cogroup(vocab_by_bucket)
        .applyInArrow(look_up_words, _LOOKUP_SCHEMA)
    )
    texts = tokenized.where("bucket IS NULL").drop("words", "n")
    return texts.unionByName(
        _partition_by_share(lookups, n_shares), allowMissingColumns=True
    )


def _partition_by_share(lanes: DataFrame, n_shares: int) -> DataFrame:
    return materialize_compact(
        extend(lanes, share=f"lane % {n_shares}"), folders_by=["share"]
    )


class _Lane:
    """An encoded lane: its ``texts`` as one ``stream``, and a ``network`` over its ``symbols``."""

    def __init__(self, rows: pa.Table, symbols: np.ndarray, vectors: np.ndarray):
        self.symbols, self.vectors = symbols, vectors
        token_symbols = symbols[symbols >= 0]
        layers, embeddings = np.split(vectors, [-len(token_symbols)])
        self.network = network.Network(
            layers.ravel(), embeddings, (token_symbols >> _HASH_BITS).astype("i2")
        )

        words = explode_bundles(
            rows.select(["bucket", "symbol", "log_share"]).sort_by("bucket")
        )
        indices = token_symbols.searchsorted(words["symbol"].to_numpy()).astype(
            np.int32
        )
        self.texts = rows.filter(rows["draw"].is_valid()).sort_by("draw")
        self.coded = [
            np.frombuffer(codes, np.int32) for codes in self.texts["codes"].to_pylist()
        ]
        self.log_shares = words["log_share"].to_numpy()
        self.stream = network.concat_with_padding(
            indices[codes] for codes in self.coded
        )

    def train(self, rate: float, n_buckets: int) -> pa.Table:
        initial_vectors = self.vectors.copy()
        self.network.train(self.stream, rate)
        return bundle_updates(self.symbols, self.vectors - initial_vectors, n_buckets)

    def score(self) -> pa.Table:
        n_words = np.array([*map(len, self.coded)])
        scores = self.network.log_probabilities(self.stream)[
            self.stream != network.PADDING
        ]
        scores += self.log_shares[np.concatenate(self.coded)]
        sums = np.bincount(
            np.repeat(np.arange(len(n_words)), n_words), scores, len(n_words)
        )
        columns = [self.texts["doc_id"], n_words, sums.astype(np.float64)]
        return pa.table(columns, ["doc_id", "n_words", "log_likelihood"])


def _map_lanes(
    lanes: DataFrame,
    model: MaskedModel,
    func: Callable[[_Lane], pa.Table],
    schema: str,
    n_buckets: int,
) -> DataFrame:
    """Apply ``func`` to each encoded lane using the model's current weights."""
    seed = model.seed
    layers = network.initial_weights(model.totals, model.seed).reshape(-1, VECTOR_DIM)

    def process_lane(
        rows: pa.Table, symbols: np.ndarray, deltas: np.ndarray
    ) -> pa.Table:
        embeddings = network.initial_embeddings(symbols[len(layers) :], seed)
        return func(_Lane(rows, symbols, np.vstack([layers, embeddings]) + deltas))

    shared_symbols = np.append(
        _FIRST_LAYER_SYMBOL + np.arange(len(layers)), _EDGE_SYMBOL
    )
    return model.learned.map_lanes(
        lanes, shared_symbols, process_lane, schema, n_buckets
    )


def _train(
    docs: DataFrame, config: TrainingConfig
) -> tuple[MaskedModel, DataFrame, int]:
    """Train a model and return it with the encoded documents and the lane count."""
    n_words = _estimate_words(docs)
    merges = config.merges or choose_merge_count(n_words, config.lane_words)
    n_parallel = 1 + n_words // (merges * config.lane_words)
    n_lanes = merges * n_parallel
    n_steps = config.epochs * merges
    n_buckets = _choose_bucket_count(docs.sparkSession, n_parallel)

    tokenized = _tokenize_documents(docs, n_lanes, merges)
    model = build_frequency_model(
        _sum_word_counts(tokenized), config.seed, config.min_count
    )
    encoded = _encode(tokenized, n_lanes, model, merges)
    for step in range(n_steps):
        lanes = encoded.where(f"share = {step % merges}")
        rate = config.learning_rate * (1 - step / n_steps)
        train_lane = partial(_Lane.train, rate=rate, n_buckets=n_buckets)
        updates = _map_lanes(lanes, model, train_lane, UPDATES_SCHEMA, n_buckets)
        model = replace(model, learned=model.learned.updated(updates, n_buckets))
    return model, encoded, n_lanes


def _score(encoded: DataFrame, n_lanes: int, model: MaskedModel) -> DataFrame:
    n_buckets = _choose_bucket_count(encoded.sparkSession, n_lanes)
    scores = _map_lanes(encoded, model, _Lane.score, _SCORES_SCHEMA, n_buckets)
    return extend(scores, pseudo_perplexity="exp(try_divide(-log_likelihood, n_words))")
