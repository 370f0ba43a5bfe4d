"""Detect documents that contain exact or near-duplicate copies of benchmark items.

Items are indexed in size-bounded shards that are broadcast to the executors, so each full text is
searched within its partition. A single shard requires no document shuffle. See `window_index` for
the matching algorithm.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from quillmeter.llm.arrays import slice_texts
from quillmeter.llm.columns import text_digest, sanitized_text, join_text_results
from quillmeter.llm.window_index import MatchRule, WindowIndex
from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path

SHARD_CHARS = 4 << 20
MIN_ITEM_COST = 64
BATCH_BYTES = 512 << 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return each document's `doc_id` and its `matches` against `benchmark` (`item_id`, `text`).

    Each match holds the `item_id`, `start_word`, `end_word` and `similarity` of an item's best
    window, with ties going to the earliest. Matching ignores case and punctuation. Texts and items
    that are null or shorter than a shingle never match, and items are deduplicated.

    Long texts are not truncated, and an empty benchmark yields no matches. There is one output row
    per input row, including duplicates and rows with null ids. Other columns are ignored, and
    empty input yields an empty result.
    """
    results = _match_benchmark(docs, F.col("doc_id"), benchmark, rule, shard_chars)
    return results.select("doc_id", F.sort_array("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` matches, keeping all columns."""
    results = _match_benchmark(
        docs, F.struct("*").alias("row"), benchmark, rule, shard_chars
    )
    return results.where(F.size("matches") == 0).select("row.*")


def _match_benchmark(
    docs: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    rule: MatchRule,
    shard_chars: int,
) -> DataFrame:
    """Return `passthrough_col` and `matches`, scanning once per shard to bound task memory."""
    add_package_to_worker_path(docs.sparkSession)
    match_cols = (
        _matches(benchmark, items, rule)
        for items in _shard_benchmark(benchmark, shard_chars)
    )
    first_matches = next(match_cols).alias("matches")
    extra_dfs = [
        materialize(
            docs.select(text_digest(), F.explode(match_col).alias("match")), "matches"
        )
        for match_col in match_cols
    ]
    if not extra_dfs:
        return docs.select(passthrough_col, first_matches)
    extra_matches = (
        reduce(DataFrame.union, extra_dfs)
        .groupBy("text_key")
        .agg(F.collect_set("match"))
    )
    joined = join_text_results(
        docs, extra_matches.toDF("text_key", "more"), passthrough_col, first_matches
    )
    return joined.withColumn(
        "matches", F.concat("matches", F.coalesce("more", F.array()))
    )


def _shard_benchmark(benchmark: DataFrame, shard_chars: int) -> Iterator[list[Row]]:
    """Yield one or more shards of distinct items. Only single-item shards can exceed the limit."""
    items, size = [], 0
    distinct_items = benchmark.select(
        "item_id", sanitized_text().alias("text")
    ).distinct()
    for item in distinct_items.toLocalIterator():
        cost = max(len(item.text), MIN_ITEM_COST)
        if items and size + cost > shard_chars:
            yield items
            items, size = [], 0
        items.append(item)
        size += cost
    yield items


def _matches(benchmark: DataFrame, items: list[Row], rule: MatchRule) -> Column:
    fields = {
        "item_id": to_arrow_type(benchmark.select("item_id").schema[0].dataType),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "similarity": pa.float64(),
    }
    result_type = pa.list_(pa.struct(fields))
    broadcast_index = benchmark.sparkSession.sparkContext.broadcast(
        (
            [item.item_id for item in items],
            WindowIndex([item.text for item in items], rule),
        )
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def search(texts: pa.Array) -> pa.Array:
        item_ids, index = broadcast_index.value
        matches = [[] for _ in range(len(texts))]
        for chunk in slice_texts(texts, BATCH_BYTES):
            for text_idx, item_idx, *window in index.search(texts[chunk].to_pylist()):
                matches[chunk.start + text_idx].append((item_ids[item_idx], *window))
        return pa.array(matches, result_type)

    return search(sanitized_text())
