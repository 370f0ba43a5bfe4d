"""Build training batches that minimize padding for a given number of length buckets.

Sequences are padded to their bucket's upper bound. Optimal bounds are found by dynamic programming
over the length histogram, and each bucket is then split into batches that fit a token budget.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.llm.tokenizing import Encoder, use_small_batches
from quillmeter.operators.ranking import with_range_blocks, with_running_total
from quillmeter.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096
BUCKET_COUNT = 16
TOKEN_BUDGET = 65_536


def pack_documents(docs: DataFrame, encoder: Encoder, **plan_options: int) -> DataFrame:
    """Tokenize `docs` and run `plan_batches`, replacing `row` with each sequence's token `ids`.

    The ids are serialized as an array of the encoder's `id_type`. Texts are tokenized once, and
    planning uses only their lengths. Null or empty text yields a single end-of-text token.

    Long texts are split into multiple sequences, never truncated. Rows with null or duplicate ids
    are packed normally. Other columns are ignored, and empty input yields an empty result.
    """
    ids = encoder.packed_ids(docs.sparkSession).alias("ids")
    itemsize = encoder.id_type.itemsize
    tokenized = docs.select("doc_id", ids).withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "n_tokens": (F.length("ids") / itemsize).cast("long"),
        }
    )
    with use_small_batches(docs.sparkSession):
        tokenized = materialize(tokenized, "ids")
    first_byte = F.col("token_start") * itemsize + 1
    n_bytes = F.col("n_tokens") * itemsize
    return (
        plan_batches(tokenized, **plan_options)
        .hint("shuffle_hash")
        .join(tokenized.select("row", "ids"), "row")
        .withColumn(
            "ids", F.substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
        )
        .drop("row")
    )


def build_padded_batches(
    sequences: DataFrame, encoder: Encoder, pad_id: int = 0
) -> DataFrame:
    """Collate `pack_documents` output into one row per training batch, within the token budget.

    `input_ids` is a serialized matrix with one row of `padded_length` ids per slot. `doc_ids` and
    `lengths` give the source document and unpadded length of each matrix row.
    """
    pad_bytes = np.array(pad_id, encoder.id_type).tobytes()
    padded = F.rpad(
        "ids", (F.col("padded_length") * len(pad_bytes)).cast("int"), F.lit(pad_bytes)
    )
    slot = F.struct("slot", "doc_id", "n_tokens", padded.alias("ids"))
    batches = sequences.groupBy("batch_id", "bucket", "padded_length").agg(
        F.sort_array(F.collect_list(slot)).alias("slots")
    )
    matrix = F.aggregate("slots.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return batches.select(
        *["batch_id", "bucket", "padded_length"],
        F.col("slots.doc_id").alias("doc_ids"),
        F.col("slots.n_tokens").alias("lengths"),
        matrix.alias("input_ids"),
    )


def plan_batches(
    lengths: DataFrame,
    max_length: int = MAX_SEQUENCE_LENGTH,
    bucket_count: int = BUCKET_COUNT,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to exactly one batch.

    `lengths` must be materialized, with `doc_id`, `n_tokens` and a unique numeric `row`. Documents
    are split into sequences of at most `max_length` tokens, or skipped if `n_tokens` is null or
    zero. Each output row describes one sequence: `row`, `doc_id`, `token_start` in the document,
    `n_tokens`, `bucket`, `padded_length`, `padding`, `batch_id` and its `slot` in the batch.
    Batches hold at most `token_budget` tokens including padding, and only the last batch in each
    bucket can be partially filled.

    Sequences are ordered by a hash seeded with `seed`, so the plan is independent of input order
    and partitioning. Duplicate rows are each assigned separately.
    """
    if not 0 < max_length <= token_budget or bucket_count < 1:
        raise ValueError(
            "need at least one bucket, and a max_length from 1 to the token_budget"
        )
    total = F.col("n_tokens").cast("long")
    start = F.col("token_start")
    sequences = (
        lengths.select("row", "doc_id", "n_tokens")
        .filter(total > 0)
        .withColumn(
            "token_start", F.explode(F.sequence(F.lit(0), total - 1, F.lit(max_length)))
        )
        .withColumn("n_tokens", F.least(total - start, F.lit(max_length)))
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = find_optimal_bucket_bounds(histogram, bucket_count) or [max_length]
    batch_sizes = [token_budget // bound for bound in bounds]
    bucket_sizes = np.zeros(len(bounds), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(bounds, list(histogram)), list(histogram.values())
    )
    batch_offsets = np.cumsum([0, *-(-bucket_sizes // batch_sizes)]).tolist()

    bucket = F.col("bucket")
    position = F.col("reached") - 1
    padded_length = F.lit(bounds)[bucket].cast("long")
    batch_size = F.lit(batch_sizes)[bucket]
    smaller_bounds = F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
    return _number_within_buckets(
        sequences.withColumn("bucket", F.size(smaller_bounds)), seed
    ).select(
        *["row", "doc_id", "token_start", "n_tokens", "bucket"],
        padded_length.alias("padded_length"),
        (padded_length - F.col("n_tokens")).alias("padding"),
        (
            F.lit(batch_offsets)[bucket] + F.call_function("div", position, batch_size)
        ).alias("batch_id"),
        (position % batch_size).alias("slot"),
    )


def find_optimal_bucket_bounds(
    histogram: Mapping[int, int], bucket_count: int
) -> list[int]:
    """Return the ascending upper bounds of at most `bucket_count` buckets that minimize padding.

    `histogram` maps sequence lengths to counts. A bucket's optimal start is non-decreasing in its
    end, so each added bucket is solved with the divide-and-conquer DP optimization.
    """
    lengths = np.array([0, *sorted(histogram)])
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:])])
    n_lengths = len(histogram)
    # costs[i] is the minimum token count, including padding, for the i shortest lengths.
    # backpointers holds the optimal split points for each added bucket.
    costs, backpointers = lengths * cum_counts, []
    for n_prev_buckets in range(1, min(bucket_count, n_lengths)):
        next_costs = costs.copy()
        splits = np.zeros(n_lengths + 1, int)
        stack = [(n_prev_buckets + 1, n_lengths, n_prev_buckets, n_lengths - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_split, min(max_split + 1, end))
                totals = costs[candidates] + lengths[end] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                next_costs[end], splits[end] = totals.min(), min_split + totals.argmin()
                stack.append((low, end - 1, min_split, splits[end]))
                stack.append((end + 1, high, splits[end], max_split))
        costs = next_costs
        backpointers.append(splits)
    ends = [n_lengths] if n_lengths else []
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [int(lengths[end]) for end in reversed(ends)]


def _number_within_buckets(sequences: DataFrame, seed: int) -> DataFrame:
    """Add `reached`, a one-based row number per bucket. Range blocks split up large buckets."""
    key_cols = ["doc_id", "token_start", "n_tokens"]
    order_cols = ["draw", *key_cols, "row"]
    hashed = sequences.withColumn("draw", F.xxhash64(F.lit(seed), *key_cols))
    blocks = with_range_blocks(hashed, ["bucket", *order_cols])
    return with_running_total(blocks, ["bucket"], order_cols, reached=F.lit(1))
