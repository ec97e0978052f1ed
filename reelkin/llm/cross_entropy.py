"""Score documents by the cross-entropy difference of two language models (Moore and Lewis, 2010).

The target and background models are both word bigram models over a shared vocabulary, with
``p(word | previous) = (n(previous, word) + prior * p(word)) / (n(previous) + prior)`` and an add-one ``p(word)``.
A token's loss is therefore the loss of an unseen bigram, which needs only unigram counts, minus a gain
``ln(1 + n(previous, word) / (prior * p(word)))``. The gains of the most frequent bigrams are broadcast, which
also keeps hot keys out of the shuffle; all other bigrams are joined with the counts table.

Words are handled the same way: the vocabulary and its counts are tables, and only the most frequent words are
broadcast. Counts and losses are sums over bigrams, so only the bigrams that contain the remaining words go through
that join, not whole texts.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import SIEVE_WORDS, deduplicate_by_id, select_id_and_text
from reelkin.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_utf8_bytes,
    build_list_array,
    lengths_to_offsets,
    mix64,
    split_batches_by_size,
)
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import with_row_number
from reelkin.session import parallelism
from reelkin.storage.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    stored_result,
)

MODELS = ("target", "background")
GAIN_COLUMNS = tuple(f"{model}_gain" for model in MODELS)
LOSS_COLUMNS = tuple(f"{model}_loss" for model in MODELS)
# Token ids, in order: the unknown word, end of text, the broadcast words, and then all other words.
UNKNOWN, END, FIRST_WORD = range(3)
# Sentinels in token arrays: a boundary that no bigram spans, and a word whose token id is not yet resolved.
BREAK, PENDING = -1, -2
# Approximate number of tokens that a task processes at a time.
SLICE_TOKENS = 2**18
# Number of words or bigrams that a task buffers before emitting partial counts.
COUNT_BUFFER_SIZE = 2**22
# Bigrams are hash-partitioned into one shard per this many tokens. A task aggregates one shard at a time.
SHARD_TOKENS = 2**21
# Rare bigrams are joined in this many passes, so that only one pass's shuffle files are on disk at a time.
JOIN_PARTS = 4


@dataclass(frozen=True)
class LanguageModelConfig:
    """Settings shared by the target and background models.

    The vocabulary is every word that occurs at least ``min_count`` times in the target, limited to the most frequent
    if ``vocabulary_size`` is set; all other words are counted and scored as one unknown word. A model overfits its
    training texts, so ``cross_fit`` splits all texts into two halves by hash and scores each half with the counts
    of the other. ``local_words`` and ``local_bigrams`` limit the broadcast size and do not affect scores.
    """

    vocabulary_size: int | None = None
    min_count: int = 2
    prior: float = 500.0
    cross_fit: bool = True
    local_bigrams: int = 2**20
    local_words: int = 2**18

    def __post_init__(self):
        if min(self.vocabulary_size or 0, self.local_words) < 0 or self.prior <= 0:
            raise ValueError(
                "vocabulary_size and local_words must not be negative, and prior must be positive."
            )


@dataclass(frozen=True)
class _Vocabulary:
    """Broadcast hashes of the ``n_local`` most frequent words, and a ``key`` to ``token`` lookup table for the rest.

    ``sieve`` is a Bloom filter of that table's keys. Its size is bounded, so more keys only raise the false
    positive rate.
    """

    local: Broadcast
    n_local: int
    joined: DataFrame
    n_joined: int
    sieve: Broadcast


@dataclass(frozen=True)
class _TokenIndexer:
    """Assigns an index to each of ``size`` tokens in each cross-fit half, and a bigram key to each pair of indices."""

    size: int
    n_halves: int

    def __post_init__(self):
        if self.size > 2**31 or self.n_numbers**2 > 2**63:
            raise OverflowError(
                f"The bigrams of {self.size} words cannot be numbered in 64 bits."
            )

    @property
    def n_numbers(self) -> int:
        return self.size * self.n_halves

    def bigrams(
        self, batch: pa.RecordBatch, other_half: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key of every bigram in the batch, and the number of bigrams in each row."""
        tokens = batch["tokens"].flatten().to_numpy().astype(np.int64)
        lengths = _list_lengths(batch["tokens"])
        offsets = lengths_to_offsets(lengths)
        has_previous = (tokens != BREAK) & np.roll(tokens != BREAK, 1)
        has_previous[offsets[:-1]] = False
        indices = tokens * self.n_halves + np.repeat(
            self.halves(batch, other_half), lengths
        )
        return (np.roll(indices, 1) * self.n_numbers + indices)[has_previous], np.diff(
            lengths_to_offsets(has_previous)[offsets]
        )

    def halves(self, batch: pa.RecordBatch, other_half: bool) -> np.ndarray:
        return (batch["half"].to_numpy() + other_half) % self.n_halves


@stored_result
def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    background: DataFrame | None = None,
    shape: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Return ``n_tokens``, ``target_entropy``, ``background_entropy`` and their difference, ``score``, per ``doc_id``.

    Entropies are mean losses in nats per token, so a lower score means a text is closer to the ``target`` corpus
    than to the ``background``, which defaults to ``docs``. Both corpora are counted in full.

    Tokens are a text's words (letters and digits, A-Z lower-cased) plus an end-of-text token, so a null or empty
    text has one token. Rows of ``docs`` with a null id are dropped, and duplicate ids keep the text that sorts last.
    Other columns are ignored, a model with no training texts is uniform, and empty input gives empty output.
    """
    target = _with_null_doc_id(target)
    vocabulary = _build_vocabulary(target, shape)
    indexer = _TokenIndexer(
        FIRST_WORD + vocabulary.n_local + vocabulary.n_joined,
        2 if shape.cross_fit else 1,
    )
    counts_path, word_stats_path, partial_path = (
        new_scratch_path(docs.sparkSession) for _ in range(3)
    )
    # The tokenized texts are deleted when this scope exits, which frees disk space for the joins below.
    with scratch_scope(docs.sparkSession):
        docs = _tokenize(deduplicate_by_id(select_id_and_text(docs)), vocabulary)
        background = (
            docs
            if background is None
            else _tokenize(_with_null_doc_id(background), vocabulary)
        )
        counts = materialize(
            _count_bigrams([_tokenize(target, vocabulary), background], indexer),
            counts_path,
        )
        word_stats, unseen_losses = _compute_word_statistics(
            counts, indexer, shape.prior, word_stats_path
        )
        counts = counts.withColumn("n", F.expr("n_target + n_background"))
        common, rare = _split_by_frequency(counts, shape.local_bigrams)

        n_local = (FIRST_WORD + vocabulary.n_local) * indexer.n_halves
        common = _compute_bigram_gains(common, word_stats, indexer, "key")
        partial_scores = materialize(
            _compute_partial_scores(
                docs, indexer, unseen_losses, word_stats, n_local, common
            ),
            partial_path,
        )
    gains = _compute_rare_gains(partial_scores, rare, word_stats, indexer)
    losses = partial_scores.groupBy("doc_id").agg(
        *(F.sum(column).alias(column) for column in ("n_tokens", *LOSS_COLUMNS))
    )
    entropies = (
        f"({model}_loss - coalesce({model}_gain, 0)) / n_tokens AS {model}_entropy"
        for model in MODELS
    )
    scored = losses.join(gains, "doc_id", "left").selectExpr(
        "doc_id", "n_tokens", *entropies
    )
    return scored.withColumn("score", F.expr("target_entropy - background_entropy"))


def _with_null_doc_id(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("bigint(NULL) AS doc_id", "string(text) AS text")


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _split_batches_by_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of roughly ``SLICE_TOKENS`` tokens."""
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(
                np.cumsum(_list_lengths(batch["tokens"])) // SLICE_TOKENS,
                prepend=-1,
                append=-1,
            )
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))


def _count_keys_in_chunks(
    arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buffer ``arrays`` into chunks, and yield each chunk's sorted distinct keys and their counts."""
    buffer = []
    for keys in arrays:
        buffer.append(keys)
        if sum(map(len, buffer)) >= COUNT_BUFFER_SIZE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _split_by_frequency(counts: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Split ``counts`` into at most ``limit`` rows with the highest ``n`` and the remainder, keeping ties together."""
    histogram = (
        counts.groupBy("n")
        .count()
        .selectExpr("n", "sum(count) OVER (ORDER BY n DESC) AS n_rows")
    )
    threshold = (
        histogram.where(f"n_rows > {limit}")
        .selectExpr("coalesce(max(n), 0)")
        .first()[0]
    )
    return counts.where(f"n > {threshold}"), counts.where(f"n <= {threshold}")


def _build_vocabulary(target: DataFrame, config: LanguageModelConfig) -> _Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            TokenizedTexts(batch["text"], NOT_ALPHANUMERIC).hashes.view(np.int64)
            for batch in split_batches_by_size(batches)
        )
        for keys, n in _count_keys_in_chunks(hashes):
            yield pa.record_batch({"key": keys, "n": n})

    counts = (
        target.mapInArrow(count_words, "key bigint, n bigint")
        .groupBy("key")
        .agg(F.expr("sum(n) AS n"))
    )
    vocab_counts = materialize(counts.where(f"n >= {config.min_count}"))
    if config.vocabulary_size is not None:
        vocab_counts, _ = _split_by_frequency(vocab_counts, config.vocabulary_size)
    common, rare = (
        words.select("key")
        for words in _split_by_frequency(vocab_counts, config.local_words)
    )
    local = pd.Index(np.sort(common.toArrow()["key"].to_numpy()))
    numbered = with_row_number(rare, ["key"], "number")
    joined = materialize(
        numbered.selectExpr("key", f"number + {FIRST_WORD + len(local) - 1} AS token")
    )
    n_joined = joined.count()
    broadcast = target.sparkSession.sparkContext.broadcast
    return _Vocabulary(
        broadcast(local),
        len(local),
        joined,
        n_joined,
        broadcast(_build_bloom_filter(joined, n_joined)),
    )


def _build_bloom_filter(words: DataFrame, n_words: int) -> np.ndarray:
    bitmap = np.zeros(min(n_words // 2 + 1, SIEVE_WORDS), np.int64)
    slots = words.groupBy(F.expr(f"pmod(shiftright(key, 6), {len(bitmap)}) AS slot"))
    nonzero_slots = slots.agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    ).toArrow()
    bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return bitmap


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bloom_filter[(keys >> 6) % len(bloom_filter)] >> (keys & 63)) & 1 == 1


def _split_unresolved_bigrams(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Split each text's bigrams into two token lists: fully resolved bigrams, and excerpts around ``PENDING`` words."""
    is_pending = tokens == PENDING
    starts_pending_bigram = is_pending | np.roll(is_pending, -1)
    excerpt_positions = np.flatnonzero(starts_pending_bigram | np.roll(is_pending, 1))
    excerpt_ends = np.flatnonzero(~starts_pending_bigram[excerpt_positions])
    excerpt_offsets = np.searchsorted(excerpt_positions, offsets) + np.searchsorted(
        excerpt_positions[excerpt_ends], offsets
    )
    excerpts = build_list_array(
        excerpt_offsets, np.insert(tokens[excerpt_positions], excerpt_ends + 1, BREAK)
    )
    return build_list_array(offsets, np.where(is_pending, BREAK, tokens)), excerpts


def _tokenize(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Tokenize each text into one or two rows of ``doc_id``, ``half`` and ``tokens`` that cover each bigram once.

    Words that are not broadcast but pass the Bloom filter get their token ids from a join. The second row holds
    these words and their neighbours, so the first row is never shuffled.
    """
    local_vocab = vocabulary.local
    bloom_filter = vocabulary.sieve
    schema = "doc_id bigint, half bigint, tokens array<int>"

    def encode_local_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes.view(np.int64)
            vocab_indices = local_vocab.value.get_indexer(hashes)
            tokens = (FIRST_WORD + vocab_indices).astype(np.int32)
            unmatched = np.flatnonzero(vocab_indices < 0)
            pending = unmatched[_might_contain(bloom_filter.value, hashes[unmatched])]
            tokens[unmatched], tokens[pending] = UNKNOWN, PENDING
            tokens = np.insert(tokens, np.repeat(words.bounds, 2)[1:-1], END)
            token_lists = _split_unresolved_bigrams(
                tokens, lengths_to_offsets(words.counts + 2)
            )
            missing = build_list_array(
                np.searchsorted(pending, words.bounds), hashes[pending]
            )
            halves = np.array(
                [zlib.crc32(text) % 2 for text in to_utf8_bytes(batch["text"])],
                np.int64,
            )
            names = ["doc_id", "half", "tokens", "excerpts", "missing"]
            yield pa.record_batch(
                [batch["doc_id"], halves, *token_lists, missing], names
            )

    def resolve_pending_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_tokens(batches):
            tokens = batch["tokens"].flatten().to_numpy().copy()
            offsets = lengths_to_offsets(_list_lengths(batch["tokens"]))
            pending = np.flatnonzero(tokens == PENDING)
            matches = batch["found"].flatten()
            pending_offsets = np.repeat(
                np.searchsorted(pending, offsets[:-1]), _list_lengths(batch["found"])
            )
            tokens[pending] = UNKNOWN
            tokens[pending[pending_offsets + matches.field("gap").to_numpy()]] = (
                matches.field("token").to_numpy()
            )
            yield batch.select(["doc_id", "half"]).append_column(
                "tokens", build_list_array(offsets, tokens)
            )

    encoded = texts.mapInArrow(
        encode_local_words, f"{schema}, excerpts array<int>, missing array<bigint>"
    )
    encoded = materialize(
        encoded.withColumn("text_id", F.monotonically_increasing_id())
    )
    resolved = encoded.select("doc_id", "half", "tokens")
    if not vocabulary.n_joined:
        return resolved
    matched = lookup_join(
        encoded.selectExpr("text_id", "posexplode(missing) AS (gap, key)"),
        vocabulary.joined,
        "key",
        "inner",
    )
    matches_by_text = materialize(
        matched.groupBy("text_id").agg(
            F.expr("collect_list(struct(gap, token)) AS found")
        )
    )
    excerpts = encoded.selectExpr(
        "text_id", "doc_id", "half", "excerpts AS tokens"
    ).where("size(tokens) > 0")
    return resolved.union(
        materialize(
            excerpts.join(matches_by_text, "text_id", "left").mapInArrow(
                resolve_pending_tokens, schema
            )
        )
    )


def _count_bigrams(corpora: list[DataFrame], indexer: _TokenIndexer) -> DataFrame:
    """Return ``n_target`` and ``n_background`` for every bigram ``key`` in either corpus.

    Most bigrams occur once per task, so partial counts are shuffled as one array per shard instead of as rows.
    """
    n_tasks = parallelism(corpora[0].sparkSession)
    n_tokens = (
        reduce(DataFrame.union, corpora)
        .selectExpr("coalesce(sum(size(tokens)), 0)")
        .first()[0]
    )
    n_shards = n_tasks * (n_tokens // (n_tasks * SHARD_TOKENS) + 1)

    def count_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _count_keys_in_chunks(
            indexer.bigrams(batch)[0] for batch in _split_batches_by_tokens(batches)
        ):
            shards = (mix64(keys.view(np.uint64)) % n_shards).astype(np.int32)
            order = np.argsort(shards, kind="stable")
            offsets = np.flatnonzero(np.diff(shards[order], prepend=-1, append=-1))
            lists = build_list_array(offsets, keys[order]), build_list_array(
                offsets, n.astype(np.int32)[order]
            )
            yield pa.record_batch(
                [shards[order[offsets[:-1]]], *lists], ["shard", "keys", "n"]
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        for _, shard_rows in groupby(
            (row for columns in batch_columns for row in zip(*columns)),
            key=lambda row: row[0],
        ):
            _, keys, n, models = zip(*shard_rows)
            unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            bins = (
                np.repeat(models, list(map(len, keys))).astype(np.int64)
                * len(unique_keys)
                + inverse
            )
            totals = np.bincount(
                bins, np.concatenate(n), len(MODELS) * len(unique_keys)
            ).astype(np.int64)
            yield pa.record_batch(
                [unique_keys, *totals.reshape(len(MODELS), -1)],
                ["key", "n_target", "n_background"],
            )

    target, background = (
        texts.mapInArrow(count_by_shard, "shard int, keys array<bigint>, n array<int>")
        for texts in corpora
    )
    partial_counts = target.selectExpr("*", "0 AS model").union(
        background.selectExpr("*", "1")
    )
    sharded = partial_counts.repartitionById(n_tasks, "shard").sortWithinPartitions(
        "shard"
    )
    return sharded.mapInArrow(
        merge_counts, "key bigint, n_target bigint, n_background bigint"
    )


def _compute_word_statistics(
    counts: DataFrame, indexer: _TokenIndexer, prior: float, path: str
) -> tuple[DataFrame, np.ndarray]:
    """Return a table of word statistics, materialized at ``path``, and the loss of an unseen word by half and model.

    For each token index (``number``) and model, the table holds the smoothing term ``prior * p(word)`` and the
    word's gain over that loss.
    """
    sums = [F.expr(f"sum(n_{model}) AS n_{model}") for model in MODELS]
    word_counts = materialize(
        counts.groupBy(F.expr(f"key % {indexer.n_numbers} AS number")).agg(*sums), path
    )
    word_counts = word_counts.withColumn(
        "half", F.expr(f"int(number % {indexer.n_halves})")
    )
    totals = np.full((indexer.n_halves, len(MODELS)), indexer.size)
    for half, *n_tokens in word_counts.groupBy("half").agg(*sums).collect():
        totals[half] += n_tokens
    columns = {}
    for model, totals_by_half in zip(MODELS, totals.T.tolist()):
        n = F.col(f"n_{model}")
        columns[f"{model}_smoothing"] = (
            prior * (n + 1) / F.get(F.lit(totals_by_half), "half")
        )
        # The END token also precedes a text's first word, so each token serves as a bigram context exactly once.
        columns[f"{model}_gain"] = F.log1p(n) - F.log1p(n / prior)
    return word_counts.withColumns(columns).select("number", *columns), np.log(totals)


def _compute_bigram_gains(
    counts: DataFrame, word_stats: DataFrame, indexer: _TokenIndexer, id_col: str
) -> DataFrame:
    """Return ``id_col`` and the gain under each model for every row of bigram ``counts``."""
    joined = lookup_join(
        counts.withColumn("number", F.col("key") % indexer.n_numbers),
        word_stats,
        "number",
        "inner",
    )
    return joined.selectExpr(
        id_col,
        *(f"ln(1 + n_{model} / {model}_smoothing) AS {model}_gain" for model in MODELS),
    )


def _compute_partial_scores(
    docs: DataFrame,
    indexer: _TokenIndexer,
    unseen_losses: np.ndarray,
    word_stats: DataFrame,
    n_local: int,
    common: DataFrame,
) -> DataFrame:
    """Sum each row's losses using only the broadcast gains, and list its remaining ``rare_words`` and ``rare_bigrams``.

    A word is rare if its index is at least ``n_local``, and a bigram is rare if it is not in ``common``.
    """
    local, common = (
        word_stats.where(f"number < {n_local}")
        .select("number", *GAIN_COLUMNS)
        .toArrow(),
        common.toArrow(),
    )
    # The last row of both arrays stays zero and is the default gain for rare words and bigrams.
    gains_by_word, gains_by_bigram = (
        np.zeros((n_rows + 1, len(MODELS))) for n_rows in (n_local, len(common))
    )
    gains_by_word[local["number"].to_numpy()] = np.column_stack(
        [local[gain].to_numpy() for gain in GAIN_COLUMNS]
    )
    gains_by_bigram[:-1] = np.column_stack(
        [common[gain].to_numpy() for gain in GAIN_COLUMNS]
    )
    lookup_tables = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(common["key"].to_numpy()), gains_by_bigram, gains_by_word)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_keys, bigram_gains, word_gains = lookup_tables.value
        for batch in _split_batches_by_tokens(batches):
            keys, n_tokens = indexer.bigrams(batch, other_half=True)
            word_indices = keys % indexer.n_numbers
            bigram_indices = common_keys.get_indexer(keys)
            offsets = lengths_to_offsets(n_tokens)
            gains = word_gains.take(
                word_indices, axis=0, mode="clip"
            ) + bigram_gains.take(bigram_indices, axis=0)
            losses = (
                n_tokens[:, None]
                * unseen_losses[indexer.halves(batch, other_half=True)]
            )
            losses[n_tokens > 0] -= np.add.reduceat(gains, offsets[:-1][n_tokens > 0])
            rare_words = build_list_array(
                lengths_to_offsets(word_indices >= n_local)[offsets],
                word_indices[word_indices >= n_local],
            )
            rare_bigrams = build_list_array(
                lengths_to_offsets(bigram_indices < 0)[offsets],
                keys[bigram_indices < 0],
            )
            names = ["doc_id", "n_tokens", *LOSS_COLUMNS, "rare_words", "rare_bigrams"]
            yield pa.record_batch(
                [batch["doc_id"], n_tokens, *losses.T, rare_words, rare_bigrams], names
            )

    schema = (
        "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
    )
    return docs.mapInArrow(
        score_batches, f"{schema}, rare_words array<bigint>, rare_bigrams array<bigint>"
    )


def _compute_rare_gains(
    partial_scores: DataFrame,
    counts: DataFrame,
    word_stats: DataFrame,
    indexer: _TokenIndexer,
) -> DataFrame:
    """Sum the gains of the rare words and bigrams listed in ``partial_scores`` for each ``doc_id``."""

    def sum_by_doc(gains: DataFrame) -> DataFrame:
        return gains.groupBy("doc_id").agg(
            *(F.sum(gain).alias(gain) for gain in GAIN_COLUMNS)
        )

    sums = [
        sum_by_doc(
            lookup_join(
                partial_scores.selectExpr("doc_id", "explode(rare_words) AS number"),
                word_stats,
                "number",
                "inner",
            )
        )
    ]
    occurrences = partial_scores.selectExpr("doc_id", "explode(rare_bigrams) AS key")
    for bucket in range(JOIN_PARTS):
        in_bucket = f"pmod(xxhash64(key), {JOIN_PARTS}) = {bucket}"
        matched = lookup_join(
            occurrences.where(in_bucket), counts.where(in_bucket), "key", "inner"
        )
        sums.append(
            materialize(
                sum_by_doc(
                    _compute_bigram_gains(matched, word_stats, indexer, "doc_id")
                )
            )
        )
    return sum_by_doc(reduce(DataFrame.union, sums))
